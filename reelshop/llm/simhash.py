"""SimHash near-duplicates: documents whose 64-bit fingerprints differ in a few bits.

Fingerprints are linked by a self-join of a binary trie. The join walks pairs of trie
nodes together, adds up the bits in which their paths differ and leaves a pair as soon
as more bits differ than allowed. To spread it over tasks, the trie is built three times
with the fingerprint's bits rotated: when at most two bits differ, at least one third of
the bits is equal, so every link lies below one node at that depth in one of the tries.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelshop.llm.components import components
from reelshop.llm.rows import drop_rows, row_key
from reelshop.session import shared_dir

HASH_SEED = 42
#: Fingerprints that one task compares at a time below a trie node; larger nodes are split first.
LEAF_ROWS = 1024
#: Bits by which a large node is split at a time.
SPLIT_BITS = 6


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """The text's SimHash: bit i is set if it is set in over half of the shingles' hashes.

    A-Z are lower-cased; words end at ASCII white space. A text of fewer words than a
    shingle counts as one shingle; a text without words has fingerprint 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    if len(words) < shingle:
        shingles = iter([b" ".join(words)])
        n = 1
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle))))
        n = len(words) - shingle + 1
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64, n)
    counts = np.zeros(64, np.int64)
    for at in range(0, n, 1 << 16):
        block = hashes[at:at + (1 << 16)].astype("<u8").view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``(doc_id, row_key, fingerprint)`` per row of ``docs``; the fingerprint is a signed long."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.fromiter((fingerprint(t.as_py(), shingle) for t in batch["text"]),
                                 np.uint64, batch.num_rows)
            yield pa.record_batch([batch["doc_id"], batch["row_key"], pa.array(prints.view(np.int64))],
                                  names=["doc_id", "row_key", "fingerprint"])

    source = docs.select("doc_id", row_key(docs).alias("row_key"), "text")
    kinds = dict(source.dtypes)
    return source.mapInArrow(
        run, f"doc_id {kinds['doc_id']}, row_key {kinds['row_key']}, fingerprint bigint")


def close_pairs(keys: np.ndarray, starts: np.ndarray, ends: np.ndarray,
                max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs of ``keys`` within one group that differ in ``max_bits`` bits or fewer.

    ``keys`` are distinct unsigned 64-bit values, sorted within each ``[start, end)``
    group. All groups' tries are walked at once, one bit a step.
    """
    a0, a1, b0, b1 = starts, ends, starts, ends
    spent = np.zeros(len(starts), np.int8)
    found: list[tuple[np.ndarray, np.ndarray]] = []
    for bit in range(63, -1, -1):
        # Pairs of single keys need no more steps: their remaining bits are counted at once.
        single = (a1 - a0 == 1) & (b1 - b0 == 1)
        if single.any():
            i, j = a0[single], b0[single]
            near = (i != j) & (np.bitwise_count(keys[i] ^ keys[j]) <= max_bits)
            found.append((i[near], j[near]))
            a0, a1, b0, b1, spent = (x[~single] for x in (a0, a1, b0, b1, spent))
        if not len(a0):
            break
        zeros = np.concatenate([[0], np.cumsum((keys >> np.uint64(bit)) & np.uint64(1) == 0)])
        am, bm = a0 + zeros[a1] - zeros[a0], b0 + zeros[b1] - zeros[b0]
        same = a0 == b0
        parts = [(a0, am, b0, bm, spent), (am, a1, bm, b1, spent), (a0, am, bm, b1, spent + 1),
                 tuple(x[~same] for x in (am, a1, b0, bm, spent + 1))]
        a0, a1, b0, b1, spent = (np.concatenate(x) for x in zip(*parts))
        live = (a1 > a0) & (b1 > b0) & (spent <= max_bits)
        a0, a1, b0, b1, spent = (x[live] for x in (a0, a1, b0, b1, spent))
    different = a0 != b0
    found.append((a0[different], b0[different]))
    return np.concatenate([x[0] for x in found]), np.concatenate([x[1] for x in found])


def _lowest_linked(n: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """For each of n nodes the lowest node that the links i-j lead to."""
    lowest = np.arange(n)
    while True:
        low = np.minimum(lowest[i], lowest[j])
        new = lowest.copy()
        np.minimum.at(new, i, low)
        np.minimum.at(new, j, low)
        new = new[new]
        if (new == lowest).all():
            return lowest
        lowest = new


def _links_below(max_bits: int):
    """Links among the keys of each node: every linked key with the lowest one it leads to."""
    def links(node: np.ndarray, keys: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
        starts = np.flatnonzero(np.concatenate([[True], node[1:] != node[:-1]]))
        ends = np.append(starts[1:], len(node))
        cost = np.cumsum((ends - starts) ** 2) // (4 * LEAF_ROWS ** 2)
        a, b = [], []
        for part in np.unique(cost):
            chosen = cost == part
            i, j = close_pairs(keys, starts[chosen], ends[chosen], max_bits)
            a.append(i)
            b.append(j)
        lowest = _lowest_linked(len(keys), np.concatenate(a), np.concatenate(b))
        linked = np.flatnonzero(lowest != np.arange(len(keys)))
        return pa.record_batch([pa.array(prints[linked]), pa.array(prints[lowest[linked]])],
                               names=["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [np.empty(0, np.int64)] * 3
        for batch in batches:
            node, key, prints = (np.concatenate([h, batch[c].to_numpy(zero_copy_only=False)])
                                 for h, c in zip(held, ("node", "key", "fingerprint")))
            if not len(node):
                continue
            cut = int(np.flatnonzero(node == node[-1])[0])  # the last node may go on
            held = [node[cut:], key[cut:], prints[cut:]]
            if cut:
                yield links(node[:cut], _unsigned(key[:cut]), prints[:cut])
        if len(held[0]):
            yield links(held[0], _unsigned(held[1]), held[2])

    return run


def _unsigned(order: np.ndarray) -> np.ndarray:
    """Keys were stored with the top bit turned, so that signed order is unsigned order."""
    return order.view(np.uint64) ^ np.uint64(1 << 63)


def fingerprint_links(prints: DataFrame, max_bits: int = 2, leaf_rows: int = LEAF_ROWS) -> DataFrame:
    """Links ``(a, b)`` that connect all distinct ``fingerprint`` values within ``max_bits`` bits.

    Within a group of close fingerprints, each is linked to one of them instead of to all,
    which connects the same values with far fewer rows. Trie nodes with more than
    ``leaf_rows`` values are first split into pairs of lower nodes, so no task meets an
    unbounded group.
    """
    parts = max_bits + 1
    cuts = [round(64 * i / parts) for i in range(parts + 1)]
    turned = prints.select("fingerprint").where("fingerprint IS NOT NULL").distinct().select(
        "fingerprint", F.explode(F.array(*(
            F.struct(F.lit(i).alias("trie"), F.lit(cuts[i + 1] - cuts[i]).alias("depth"),
                     (F.shiftleft("fingerprint", cuts[i]).bitwiseOR(
                         F.shiftrightunsigned("fingerprint", 64 - cuts[i])) if cuts[i]
                      else F.col("fingerprint")).alias("key"))
            for i in range(parts)))).alias("t")).select("fingerprint", "t.*")
    prefix = F.expr("shiftrightunsigned(key, 64 - depth)")
    counted = (turned.groupBy("trie", "depth", prefix.alias("p")).agg(F.count(F.lit(1)).alias("n"))
               .where("n > 1").checkpoint())
    pairs = counted.select("trie", "depth", F.col("p").alias("pa"), F.col("p").alias("pb"),
                           F.lit(0).alias("spent"), F.col("n").alias("size"))
    done = pairs.where(F.col("size") <= leaf_rows)
    large = pairs.where(F.col("size") > leaf_rows)
    while not large.isEmpty():
        depth = F.least(F.lit(64), F.col("depth") + SPLIT_BITS)
        kept = large.select("trie", "depth").distinct()
        below = (turned.drop("depth").join(F.broadcast(kept), "trie")
                 .groupBy("trie", "depth", depth.alias("to"),
                          F.expr(f"shiftrightunsigned(key, 64 - least(64, depth + {SPLIT_BITS}))").alias("c"),
                          F.expr("shiftrightunsigned(key, 64 - depth)").alias("p"))
                 .agg(F.count(F.lit(1)).alias("n")))
        left = below.select("trie", "depth", "to", F.col("p").alias("pa"), F.col("c").alias("ca"),
                            F.col("n").alias("na"))
        right = below.select("trie", "depth", F.col("p").alias("pb"), F.col("c").alias("cb"),
                             F.col("n").alias("nb"))
        spent = F.bit_count(F.col("ca").bitwiseXOR(F.col("cb")))
        split = (large.drop("size", "spent").join(left, ["trie", "depth", "pa"])
                 .join(right, ["trie", "depth", "pb"])
                 .where((F.col("pa") != F.col("pb")) | (F.col("ca") <= F.col("cb")))
                 .where(spent <= max_bits)
                 .select("trie", F.col("to").alias("depth"), F.col("ca").alias("pa"),
                         F.col("cb").alias("pb"), spent.alias("spent"),
                         F.when(F.col("ca") == F.col("cb"), F.col("na"))
                         .otherwise(F.col("na") + F.col("nb")).alias("size"))
                 .where("size > 1").checkpoint())
        ready = (F.col("size") <= leaf_rows) | (F.col("depth") == 64)
        done = done.union(split.where(ready))
        large = split.where(~ready)
    nodes = done.select("trie", "depth", F.xxhash64("trie", "depth", "pa", "pb").alias("node"),
                        F.explode(F.array_distinct(F.array("pa", "pb"))).alias("p"))
    depths = nodes.select("trie", "depth").distinct()
    leaves = (turned.drop("depth").join(F.broadcast(depths), "trie")
              .withColumn("p", F.expr("shiftrightunsigned(key, 64 - depth)"))
              .join(nodes, ["trie", "depth", "p"])
              .select("node", F.col("key").bitwiseXOR(F.lit(-(1 << 63))).alias("key"), "fingerprint"))
    return (leaves.repartition("node").sortWithinPartitions("node", "key")
            .mapInArrow(_links_below(max_bits), "a bigint, b bigint"))


def near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """``(doc_id, row_key, fingerprint, component_id)`` for every row of ``docs(doc_id, text)``.

    ``component_id`` is the smallest ``doc_id`` that links of ``max_bits`` differing bits or
    fewer lead to, the row's own included. NULL and empty texts have fingerprint 0 and are
    linked like any other; repeated rows share a component; an empty table gives no rows.
    Other columns of ``docs`` are ignored. Equal fingerprints are one node of the graph,
    however many documents have them.
    """
    shared_dir(docs.sparkSession)
    prints = fingerprints(docs, shingle).checkpoint()
    roots = components(fingerprint_links(prints, max_bits).distinct().checkpoint()).select(
        F.col("node").alias("fingerprint"), "root")
    classes = (prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
               .join(roots, "fingerprint", "left")
               .withColumn("root", F.coalesce("root", "fingerprint")))
    lowest = classes.groupBy("root").agg(F.min("first").alias("component_id"))
    # Written first, so that the join below can split a fingerprint that a third of all texts have.
    known = classes.join(lowest, "root").select("fingerprint", "component_id").checkpoint()
    return (prints.join(known, "fingerprint")
            .select("doc_id", "row_key", "fingerprint", "component_id"))


def keep_one_per_group(docs: DataFrame, shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """``docs`` with one row of each near-duplicate group: the one with the smallest ``doc_id``.

    All columns are kept. Rows repeated under that id stay together; a group without any
    id is kept whole.
    """
    found = near_duplicates(docs, shingle, max_bits)
    gone = found.where(~F.col("doc_id").eqNullSafe(F.col("component_id")))
    return drop_rows(docs, gone)
