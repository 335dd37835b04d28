"""Documents whose sets of word n-grams are similar, found with a prefix filter and parity bits.

If two sets are similar, the first few members of each have one in common, whatever order the
members are put in, as long as it is the same for all documents. So the prefixes name candidates.
The order goes by frequency, rare n-grams first, which keeps passages that several documents share
out of the prefixes; a sketch of fixed size counts the n-grams for that. Each set also has a row of
bits that tell whether an odd number of members fell on them. Two sets differ in at least as many
members as bits, so only candidates whose bits are close have their texts compared. Equal sets
count as one, and documents already known to be linked are not compared again, so large groups of
near copies do not lead to all their pairs.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelshop.llm.components import components, shortened
from reelshop.llm.rows import row_key, text_parts, written
from reelshop.session import shared_dir

#: Counters of the frequency sketch; n-grams whose hashes begin alike share one.
SKETCH_BITS = 22
#: The sketch travels in pieces of so many counters.
PIECE = 1 << 14
#: Columns of the rows' digests and of the sketch's pieces, which are computed together.
COUNTED = ["doc_id", "h1", "h2", "n", "piece", "counts"]
#: Members of a group that are compared with one of them before all pairs are.
STAR_ROWS = 1000
#: Chosen documents that each is compared with at a time.
STARS = 4
#: All pairs are compared at once when they are no more than this many times the rows they come from or, later,
#: the rows that the first comparison with chosen documents took, or when such a comparison has hardly lessened them.
MOST_PAIRS = 1
#: Steps that shorten the links between comparisons; what they leave is done at the end.
STEPS = 2
#: Documents of one side of a block of comparisons.
BLOCK_ROWS = 256
#: Numbers that a table sent to every task may hold; larger tables are joined by shuffle.
MOST_BROADCAST = 2_500_000


def ngrams(text: str | None, n: int) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``n`` words; fewer words are one run, none give nothing.

    A-Z are lower-cased; words end at ASCII white space.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    n = min(n, len(words))
    runs = np.zeros(len(words) - n + 1, np.uint64)
    for i in range(n):
        runs = runs * np.uint64(0x9E3779B97F4A7C15) + hashes[i:i + len(runs)]
    runs.sort()
    return runs[np.concatenate(([True], runs[1:] != runs[:-1]))]


def _shuffled(hashes: np.ndarray) -> np.ndarray:
    """The hashes' ranks in a random order."""
    x = hashes + np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _parities(hashes: np.ndarray) -> bytes:
    """A bit for each of two to four times as many places as there are hashes: whether an odd number fell on it."""
    places = max(64, 2 << len(hashes).bit_length())
    found = np.bincount((hashes & np.uint64(places - 1)).astype(np.int64), minlength=places)
    return np.packbits((found & 1).astype(np.uint8)).tobytes()


def _differing(one: bytes, other: bytes) -> int:
    """The number of differing parities, and so the least number of members that only one of two sets has."""
    short, long = sorted((np.frombuffer(one, np.uint8), np.frombuffer(other, np.uint8)), key=len)
    return int(np.bitwise_count(short ^ np.bitwise_xor.reduce(long.reshape(-1, len(short)))).sum())


def _tally(n: int):
    """Every row's digest and set size, and after them the task's counters of the sketch, packed in pieces."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, kind = np.zeros(1 << SKETCH_BITS, np.int32), None
        for batch in text_parts(batches):
            members, columns = _sized(batch["text"], n)
            np.add.at(total, np.concatenate(members) >> np.uint64(64 - SKETCH_BITS), 1)
            kind = batch["doc_id"].type
            yield pa.record_batch([batch["doc_id"], *columns, pa.nulls(len(members), pa.int64()),
                                   pa.nulls(len(members), pa.binary())], names=COUNTED)
        pieces = total.reshape(-1, PIECE)
        used = np.flatnonzero(pieces.any(axis=1))
        if len(used):
            packed = pa.array([zlib.compress(pieces[i].tobytes(), 1) for i in used], pa.binary())
            yield pa.record_batch([pa.nulls(len(used), kind), *[pa.nulls(len(used), pa.int64())] * 3, pa.array(used),
                                   packed], names=COUNTED)
    return run


def _frequencies(counters: DataFrame) -> np.ndarray:
    """A class per counter of the sketch, higher for higher counts.

    Every document counts. N-grams that share a counter blur each other's frequency, by the square
    root of the usual count. Classes are much finer than that: a passage need not stand out from all
    counters to stay out of the prefixes, only from the lowest ones of its document.
    """
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for piece, counts in zip(batch["piece"].to_pylist(), batch["counts"]):
                total[piece] = total.get(piece, 0) + np.frombuffer(zlib.decompress(counts.as_py()), np.int32).astype(np.int64)
        yield pa.record_batch([pa.array(list(total), pa.int64()),
                               pa.array([c.tobytes() for c in total.values()], pa.binary())],
                              names=["piece", "counts"])

    counts = np.zeros((1 << SKETCH_BITS) // PIECE * PIECE, np.int64).reshape(-1, PIECE)
    for piece, found in counters.repartition("piece").mapInArrow(add, "piece bigint, counts binary").collect():
        counts[piece] = np.frombuffer(found, np.int64)
    usual = np.median(counts)
    over = (counts.ravel() - usual) / np.sqrt(max(usual, 1))
    return np.clip(np.rint(32 + 16 * np.arcsinh(over)), 0, 255).astype(np.uint8)


def _sized(texts: pa.Array, n: int) -> tuple[list[np.ndarray], list[pa.Array]]:
    """The texts' sets, and columns with the two halves of each set's digest and its size."""
    members = [ngrams(text.as_py(), n) for text in texts]
    h1, h2 = np.frombuffer(b"".join(xxhash.xxh3_128_digest(m.tobytes()) for m in members), "<i8").reshape(-1, 2).T
    return members, [pa.array(h1), pa.array(h2), pa.array([len(m) for m in members], pa.int64())]


def _prefixes(n: int, least: int, classes: np.ndarray):
    """Each set with its prefix, as ranks, and its parity bits."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_parts(batches):
            members, columns = _sized(batch["text"], n)
            prefixes = []
            for held in members:
                length = len(held) + (-len(held) * least // 100) + (len(held) > 0)
                frequent = classes[held >> np.uint64(64 - SKETCH_BITS)].astype(np.uint64) << np.uint64(56)
                prefixes.append(np.sort(frequent | _shuffled(held) >> np.uint64(8))[:length])
            ends = np.concatenate([[0], np.cumsum([len(p) for p in prefixes])]).astype(np.int32)
            yield pa.record_batch([
                batch["doc_id"], batch["text_hash"], *columns,
                pa.ListArray.from_arrays(ends, np.concatenate(prefixes).view(np.int64)),
                pa.array([_parities(held) for held in members], pa.binary())],
                names=["doc_id", "text_hash", "h1", "h2", "n", "first", "parities"])
    return run


def _sent(table: DataFrame, rows: int) -> DataFrame:
    """A table of at most so many ``rows``, marked to be sent to every task if it is small."""
    return F.broadcast(table) if rows * len(table.columns) <= MOST_BROADCAST else table


def _may_link(least: int) -> Column:
    """Whether sets ``x`` and ``y`` are large enough and their first common member comes soon enough."""
    rest = F.least(F.col("x.n") - F.col("x.at"), F.col("y.n") - F.col("y.at"))
    return (100 + least) * rest >= least * (F.col("x.n") + F.col("y.n"))


def _verify(docs: DataFrame, nodes: DataFrame, pairs: DataFrame, n: int, least: int) -> DataFrame:
    """Those of ``pairs(a, b)`` that are similar: their parities are close, and enough n-grams are the same."""
    @F.arrow_udf("boolean")
    def close(n_a: pa.Array, n_b: pa.Array, parities_a: pa.Array, parities_b: pa.Array) -> pa.Array:
        rows = zip(*(column.to_pylist() for column in (n_a, n_b, parities_a, parities_b)))
        return pa.array([(100 + least) * _differing(one, other) <= (100 - least) * (x + y) for x, y, one, other in rows],
                        pa.bool_())

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, members = None, {}
        for batch in batches:
            linked = []
            for row, (key, a, b) in enumerate(zip(*(batch[c].to_pylist() for c in ("block", "a", "b")))):
                if key != block:
                    block, members = key, {}
                if b is None:
                    members[a] = ngrams(batch["text"][row].as_py(), n)
                    continue
                one, other = members[a], members[b]
                common = len(np.intersect1d(one, other, assume_unique=True))
                if 100 * common >= least * (len(one) + len(other) - common):
                    linked.append(row)
            yield batch.select(["a", "b"]).take(pa.array(linked, pa.int64()))

    def ends(pairs, *columns):
        return pairs.select("a", "b", F.explode(F.array(*(F.struct(F.col(c).alias("node"), *(
            F.col(f"{more}_{c}").alias(more) for more in columns)) for c in "ab"))).alias("end")).select("a", "b", "end.*")

    def both(joined, *columns):
        return joined.groupBy("a", "b").agg(*(
            F.first(F.when(F.col("node") == F.col(c), F.col(column)), ignorenulls=True).alias(f"{column}_{c}")
            for column in columns for c in "ab"))

    pairs, total = written(pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    met = (both(nodes.join(_sent(ends(pairs), 2 * total["rows"]), "node"), "key", "n", "parities")
           .where(close("n_a", "n_b", "parities_a", "parities_b"))
           .select("a", "b", "key_a", "key_b").checkpoint())
    blocks = _blocks(ends(met, "key")).checkpoint()
    wanted, total = written(blocks.select("block", "node", F.col("key.id").alias("id"), F.col("key.text").alias("hash"))
                            .distinct())
    texts = docs.join(_sent(wanted, total["rows"]), docs["doc_id"].eqNullSafe(F.col("id")) & (docs["text_hash"] == F.col("hash")))
    rows = texts.select("block", F.col("node").alias("a"), F.lit(None).cast("bigint").alias("b"), "text").union(
        blocks.where("node = a").select("block", "a", "b", F.lit(None).cast("string")))
    return (rows.repartition("block").sortWithinPartitions("block", F.asc_nulls_first("b"))
            .mapInArrow(compare, "a bigint, b bigint").checkpoint())


def _blocks(ends: DataFrame) -> DataFrame:
    """``ends(a, b, node, ...)`` of pairs with the ``block`` in which each pair is compared.

    Documents near each other in the graph of pairs are put together, ``BLOCK_ROWS`` at a time, and a
    block holds the pairs between two such sets: its texts are sent once, not once per pair.
    """
    near = ends.groupBy("node").agg(F.min("a").alias("label"))
    parts = near.groupBy("label").agg(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).alias("parts"))
    place, total = written(near.join(parts, "label").select(
        "node", F.xxhash64("label", F.pmod(F.xxhash64("node"), "parts")).alias("place")))
    joined = ends
    for end in "ab":
        joined = joined.join(_sent(place.withColumnsRenamed({"node": end, "place": f"place_{end}"}), total["rows"]), end)
    return joined.withColumn("block", F.xxhash64(F.least("place_a", "place_b"), F.greatest("place_a", "place_b")))


def _links(docs: DataFrame, nodes: DataFrame, n: int, least: int, most_pairs: float) -> DataFrame | None:
    """Links ``(a, b)`` that connect all similar sets of ``nodes``; None if there are none."""
    live = nodes.select("node", "n", F.posexplode("first").alias("at", "member"), F.col("node").alias("root"))
    links, before, bearable = None, float("inf"), 0
    for turn in count():
        # Only members held by documents that are not linked yet can lead to new links.
        if links is None:
            held = live.select("member", F.lit(1).alias("c"), F.col("n").alias("least_n"))
        else:
            held = live.groupBy("member", "root").agg(F.count(F.lit(1)).alias("c"), F.min("n").alias("least_n"))
        groups, total = written(
            held.groupBy("member").agg(F.sum("c").alias("m"), F.min("least_n").alias("least_n"),
                                   ((F.sum("c") * F.sum("c") - F.sum(F.col("c") * F.col("c"))) / 2).alias("pairs"))
            .where("pairs > 0"), m=F.sum("m"), pairs=F.sum("pairs"))
        pairs = total["pairs"]
        if not pairs:
            return links
        # A document whose member comes too late for the group's smallest set cannot meet a new link there.
        # Members alone can be sent to every task more often; they leave few rows for the other columns.
        live = (live.join(_sent(groups.select("member"), total["rows"]), "member")
                .join(_sent(groups.select("member", "m", "least_n"), total["rows"]), "member")
                .where((100 + least) * (F.col("n") - F.col("at")) >= least * (F.col("n") + F.col("least_n")))
                .drop("least_n").checkpoint())
        everything = pairs <= most_pairs * max(total["m"], bearable) or pairs > 0.8 * before
        before, bearable = pairs, bearable or STARS * total["m"]
        if everything:
            x, y = live.alias("x"), live.alias("y")
            candidates = (x.join(y, F.col("x.member") == F.col("y.member"))
                          .where((F.col("x.node") < F.col("y.node")) & (F.col("x.root") != F.col("y.root"))
                                 & _may_link(least))
                          .select(F.col("x.node").alias("a"), F.col("y.node").alias("b")))
        else:
            candidates = _stars(live, least, turn)
        found = _verify(docs, nodes, candidates, n, least)
        links = found if links is None else links.union(found)
        if everything:
            return links
        links = shortened(links, STEPS)
        # Documents with the same root are linked; linked ones may still have different roots.
        roots, total = written(links.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("new")))
        live = (live.drop("m").join(_sent(roots, total["rows"]), "node", "left")
                .withColumn("root", F.coalesce("new", "root")).drop("new").checkpoint())


def _stars(live: DataFrame, least: int, turn: int) -> DataFrame:
    """For each document a few chosen ones of its groups, those that it shares the most members with.

    Groups are cut into parts of about ``STAR_ROWS``, in new ways each turn, and one document of each
    part is chosen, so that none is compared with an unbounded number of others at once. Every other choice
    falls on the document with the fewest rarer members: among copies, the one that was changed least.
    """
    drawn = live.withColumn("cut", F.explode(F.array(*map(F.lit, range(STARS)))))
    draw = F.xxhash64("node", "cut", F.lit(turn))
    drawn = drawn.withColumn("part", F.pmod(draw, F.ceil(F.col("m") / STAR_ROWS)))
    group = ["member", "part", "cut"]
    chosen = drawn.groupBy(*group).agg(F.min(F.struct(
        F.when(F.col("cut") % 2 == 0, F.col("at")).otherwise(0).alias("rarer"), draw.alias("draw"), "node", "n", "at", "root",
    )).alias("s"))
    x, y = drawn.alias("x"), chosen.select(*group, "s.*").alias("y")
    return (x.join(y, [F.col(f"x.{c}") == F.col(f"y.{c}") for c in group])
            .where((F.col("x.root") != F.col("y.root")) & _may_link(least))
            .groupBy(F.col("x.node").alias("a"), "x.cut", F.col("y.node").alias("b")).agg(F.count(F.lit(1)).alias("common"))
            .groupBy("a", "cut").agg(F.max_by("b", F.struct("common", "b")).alias("b")).select("a", "b"))


def similar_groups(docs: DataFrame, n: int = 5, least: int = 80, most_pairs: float = MOST_PAIRS) -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` for every row of ``docs(doc_id, text)``.

    ``n_shingles`` is the number of distinct runs of ``n`` words. Two documents are linked if they have
    ``least`` percent of all their runs in common; ``component_id`` is the smallest ``doc_id`` that links
    lead to. NULL and empty texts have no runs and no links. Repeated rows get equal results; rows without
    an id take part, and have a NULL ``component_id`` only if no row linked to them has an id. An empty
    table gives no rows; other columns are ignored.
    """
    shared_dir(docs.sparkSession)
    source = docs.select("doc_id", row_key(docs)["text"].alias("text_hash"), "text")
    kind = dict(source.dtypes)["doc_id"]
    counted = (source.select("doc_id", "text").mapInArrow(
        _tally(n), f"doc_id {kind}, h1 bigint, h2 bigint, n bigint, piece bigint, counts binary").checkpoint())
    classes = _frequencies(counted.where("piece IS NOT NULL").select("piece", "counts"))
    nodes = (source.mapInArrow(_prefixes(n, least, classes), (
        f"doc_id {kind}, text_hash bigint, h1 bigint, h2 bigint, n bigint, first array<bigint>, "
        "parities binary")).where("n > 0").groupBy("h1", "h2")
             .agg(F.min("doc_id").alias("lowest"), F.first(F.struct(
                 F.struct(F.col("doc_id").alias("id"), F.col("text_hash").alias("text")).alias("key"),
                 "n", "first", "parities")).alias("s"))
             .select(F.monotonically_increasing_id().alias("node"), "h1", "h2", "lowest", "s.*").checkpoint())
    links = _links(source, nodes, n, least, most_pairs)
    found = nodes.select("node", "h1", "h2", "lowest")
    if links is None:
        found = found.withColumn("root", F.col("node"))
    else:
        found = found.join(components(links), "node", "left").withColumn("root", F.coalesce("root", "node"))
    lowest = found.groupBy("root").agg(F.min("lowest").alias("component_id"))
    # Written first, so that the join below can split a set that a third of all documents have.
    known = found.join(lowest, "root").select("h1", "h2", "component_id").checkpoint()
    return (counted.where("piece IS NULL").join(known, ["h1", "h2"], "left")
            .select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id")))
