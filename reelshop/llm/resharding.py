"""Resharding that moves as few bytes as it can.

Old shards and new shards form a flow network: bytes that stay in their shard cost nothing,
bytes that move cost one each. The cheapest flow says how many bytes each old shard sends
to each new one; documents then follow it in blocks of their order within the old shard.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType

from reelshop.session import run_dir, shared_dir

#: Documents larger than this share of a new shard are placed one by one; there are at most
#: ``shards / LARGE`` of them. All others are small enough to follow the flow's cuts.
LARGE = 0.005
#: Rows whose running sizes are added up in one task.
BUCKET_ROWS = 100_000


def cheapest_flow(sizes: list[int], room: list[int], home: list[int | None]) -> list[tuple[int, int, int]]:
    """``(old, new, bytes)``: the flow from old shards into the new shards' room that moves least.

    Bytes that stay in the new shard ``home[old]`` cost nothing, all others one each; there must be room
    for all. Each old shard's bytes take the cheapest way to free room, which may lead through shards
    whose bytes then move on. Old shards without a home cost the same everywhere and flow as one.
    """
    named = [old for old, new in enumerate(home) if new is not None]
    others = [old for old, new in enumerate(home) if new is None]
    supply = [sizes[old] for old in named] + [sum(sizes[old] for old in others)]
    cost = [[int(new != home[old]) for new in range(len(room))] for old in named] + [[1] * len(room)]
    sent, free = [[0] * len(room) for _ in supply], list(room)
    for source, left in enumerate(supply):
        while left:
            path = _cheapest_path(source, cost, sent, free)
            part = min([left, free[path[-1][1]], *(sent[old][came] for old, _, came in path if came is not None)])
            for old, new, came in path:
                sent[old][new] += part
                if came is not None:
                    sent[old][came] -= part
            free[path[-1][1]] -= part
            left -= part
    flow = [(old, new, part) for old, parts in zip(named, sent) for new, part in enumerate(parts) if part]
    shared, new = sent[-1], 0
    for old in others:
        left = sizes[old]
        while left:
            while not shared[new]:
                new += 1
            part = min(left, shared[new])
            flow.append((old, new, part))
            shared[new] -= part
            left -= part
    return flow


def _cheapest_path(source: int, cost: list[list[int]], sent: list[list[int]],
                   free: list[int]) -> list[tuple[int, int, int | None]]:
    """Steps ``(old, new, came)`` that bring bytes of ``source`` to free room at the least cost.

    A step sends bytes of ``old`` to ``new``, taking them out of the new shard ``came`` (None: not sent yet).
    """
    news = range(len(free))
    price, step = list(cost[source]), [(source, new, None) for new in news]
    moves = {}  # the cheapest old shard to move on between two new ones
    for came in news:
        holders = [old for old, parts in enumerate(sent) if parts[came]]
        for new in news:
            if holders and new != came:
                moves[came, new] = min((cost[old][new] - cost[old][came], old) for old in holders)
    changed = True
    while changed:
        changed = False
        for (came, new), (more, old) in moves.items():
            if price[came] + more < price[new]:
                price[new], step[new], changed = price[came] + more, (old, new, came), True
    path = [step[min((new for new in news if free[new]), key=price.__getitem__)]]
    while path[0][2] is not None:
        path.insert(0, step[path[0][2]])
    return path


def _before(rows: DataFrame, key: str, value, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the rows of the same ``key`` that come before.

    Rows are ordered by bucket, id and text. Sums are taken per bucket first, so a key that
    holds most rows is spread over many tasks.
    """
    totals = rows.groupBy(key, "_bucket").agg(F.sum(value).alias("_sum"))
    earlier = Window.partitionBy(key).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select(key, "_bucket", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_carry"))
    inside = Window.partitionBy(key, "_bucket").orderBy("doc_id", "text_crc32", "size").rowsBetween(
        Window.unboundedPreceding, -1)
    return (rows.withColumn(name, F.coalesce(F.sum(value).over(inside), F.lit(0)))
            .join(totals, [key, "_bucket"]).withColumn(name, F.col(name) + F.col("_carry")).drop("_carry"))


def place(docs: DataFrame, old_shard: str, shards: int) -> DataFrame:
    """``(doc_id, size, text_crc32, old_shard, shard, slot)``: a new shard for every row of ``docs``.

    ``docs`` has ``doc_id``, ``text`` and the column named by ``old_shard``, which says where
    a row lies now. ``size`` is the text's UTF-8 bytes plus one (NULL: 1). New shards 0 to
    ``shards - 1`` get nearly equal bytes; the largest old shards keep their documents as far
    as there is room. ``slot`` numbers a shard's rows from 0 without gaps. Repeated rows each
    get a place; a NULL old shard is one shard; an empty table gives no rows.
    """
    spark = docs.sparkSession
    shared_dir(spark)
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", (F.octet_length(text) + F.lit(1)).cast("bigint").alias("size"),
                       F.crc32(text.cast("binary")).alias("text_crc32"),
                       F.coalesce(F.col(old_shard).cast("string"), F.lit("")).alias("old_shard")).checkpoint()
    olds = rows.groupBy("old_shard").agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("n")).orderBy(
        F.desc("size"), "old_shard").collect()
    total, count = sum(r["size"] for r in olds), sum(r["n"] for r in olds)
    kept = sorted(r["old_shard"] for r in olds[:shards])
    number = {r["old_shard"]: i for i, r in enumerate(olds)}
    home = [kept.index(r["old_shard"]) if i < shards else None for i, r in enumerate(olds)]
    room = [total // shards + (i < total % shards) for i in range(shards)]

    limit = LARGE * total / shards
    large = (rows.where(F.col("size") > limit).orderBy(F.desc("size"), "doc_id", "text_crc32", "old_shard")
             .collect())  # at most shards / LARGE rows
    small = [r["size"] for r in olds]
    placed = []
    for r in large:
        old = number[r["old_shard"]]
        new = home[old]
        if new is None or room[new] < r["size"]:
            new = max(range(shards), key=room.__getitem__)
        room[new] -= r["size"]
        small[old] -= r["size"]
        placed.append((r["doc_id"], r["text_crc32"], r["old_shard"], r["size"], new))

    cuts, reached = [], [0] * len(olds)
    spare = [max(0, x) for x in room]
    for old, new, part in cheapest_flow(small, spare, home):
        cuts.append((olds[old]["old_shard"], reached[old], reached[old] + part, new))
        reached[old] += part
    cuts = spark.createDataFrame(cuts, "old_shard string, low bigint, high bigint, shard int")
    kind = rows.schema["doc_id"].dataType.simpleString()
    by_hand = spark.createDataFrame(
        placed, f"doc_id {kind}, text_crc32 bigint, old_shard string, size bigint, shard int")

    buckets = max(1, -(-count // BUCKET_ROWS))
    bucket = F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(buckets))
    # Cuts number old plus new shards, so they fit every task.
    middle = F.col("_at") + F.col("size") / 2
    follow = (_before(rows.where(F.col("size") <= limit).withColumn("_bucket", bucket), "old_shard",
                      F.col("size"), "_at")
              .join(F.broadcast(cuts), "old_shard").where((middle >= F.col("low")) & (middle < F.col("high"))))
    columns = ["doc_id", "size", "text_crc32", "old_shard", "shard"]
    every = follow.select(*columns).union(by_hand.select(*columns)).withColumn("_bucket", bucket)
    return _before(every, "shard", F.lit(1), "slot").select(*columns, F.col("slot").cast("bigint").alias("slot"))


def rewrite(docs: DataFrame, old_shard: str, placed: DataFrame, out_dir: str | None = None) -> str:
    """Write the new shards that differ from their old files; return the folder.

    Each goes to ``shard=<n>`` with its documents and their ``slot``. A shard whose rows all lie in one
    old file that holds nothing else keeps that file and is not written.
    """
    out = run_dir(docs.sparkSession, "reshard", out_dir)
    whole = (placed.groupBy("old_shard").agg(F.countDistinct("shard").alias("n")).where("n = 1")
             .select("old_shard"))
    changed = (placed.join(whole.withColumn("_whole", F.lit(True)), "old_shard", "left").groupBy("shard")
               .agg(F.countDistinct("old_shard").alias("n"), F.count("_whole").alias("w"),
                    F.count(F.lit(1)).alias("rows")).where("n > 1 OR w < rows").select("shard"))
    # Keys without NULLs, so that the texts are shuffled once for the numbering and the join.
    key = ["_id", "_no_id", "_crc", "_old"]
    doc_id = [F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("_id"), F.isnull("doc_id").alias("_no_id")]
    # Equal rows of one old shard are numbered, and each takes one of their places.
    moved = (placed.join(changed.withColumn("_changed", F.lit(True)), "shard", "left")
             .select(*doc_id, F.col("text_crc32").alias("_crc"), F.col("old_shard").alias("_old"),
                     F.struct("shard", "slot", "_changed").alias("_place"))
             .groupBy(*key).agg(F.collect_list("_place").alias("_places")))
    rows = docs.select(F.struct(*(docs[f"`{c}`"] for c in docs.columns if c not in ("shard", "slot"))).alias("_row"),
                       *doc_id, F.crc32(F.coalesce(docs["text"], F.lit("")).cast("binary")).alias("_crc"),
                       F.coalesce(docs[old_shard].cast("string"), F.lit("")).alias("_old")).withColumn(
        "_copy", F.row_number().over(Window.partitionBy(*key).orderBy(F.lit(0))))
    (rows.join(moved, key).withColumn("_place", F.element_at("_places", F.col("_copy"))).where("_place._changed")
     .select("_row.*", "_place.slot", "_place.shard").write.partitionBy("shard").parquet(out))
    return out


def reshard(docs: DataFrame, old_shard: str, shards: int, out_dir: str | None = None) -> DataFrame:
    """Place ``docs``, write the shards that change, and return the rows of ``place`` as they now lie.

    Sizes and checksums of rewritten shards are those of the stored texts.
    """
    placed = place(docs, old_shard, shards).checkpoint()
    if placed.isEmpty():
        return placed
    out = rewrite(docs, old_shard, placed, out_dir)
    text = F.coalesce("text", F.lit(""))
    kind = docs.select("doc_id", "text").schema.add("slot", LongType()).add("shard", IntegerType())
    stored = docs.sparkSession.read.schema(kind).parquet(out).select(
        "doc_id", (F.octet_length(text) + F.lit(1)).cast("bigint").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), "shard", "slot").checkpoint()
    kept = placed.join(F.broadcast(stored.select("shard").distinct()), "shard", "left_anti")
    return (stored.join(placed.select("shard", "slot", "old_shard"), ["shard", "slot"]).select(*placed.columns)
            .unionByName(kept))
