"""How filters act on each other: what each removes, in every order in which they could run.

Documents are counted by the set of filters that they fail. For every such set and order, the
step that removes its documents is the lowest position of a failed filter: a min-plus product of
the sets (0 where a filter fails, else infinity) with the positions of the filters in the orders.
Everything reported is a weighted count over those steps.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelshop.llm.rows import text_parts
from reelshop.session import shared_dir

#: Short texts, repeated words, many capitals, symbols, and copies of an earlier document.
FILTERS = "ABCDE"
COPY = 1 << FILTERS.index("E")
_NOT_CAPITALS = bytes(b for b in range(256) if not 65 <= b <= 90)
_symbols = re.compile(rb"[#$%&*|]")


def failed_filters(text: str | None) -> int:
    """The filters A to D that a text fails, as bits; NULL counts as empty.

    A: under 100 words. B: under 80 % of the words are distinct. C: over 10 % of the characters
    are capitals A-Z. D: it holds one of ``#$%&*|``. Words end at ASCII white space.
    """
    text = text or ""
    raw = text.encode("utf-8", "surrogatepass")
    words = raw.split()
    fails = (len(words) < 100, 100 * len(set(words)) < 80 * len(words),
             100 * len(raw.translate(None, _NOT_CAPITALS)) > 10 * len(text), _symbols.search(raw) is not None)
    return sum(1 << i for i, fail in enumerate(fails) if fail)


def _judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_parts(batches):
        texts = [t.as_py() for t in batch["text"]]
        digests = b"".join(xxhash.xxh3_128_digest((t or "").encode("utf-8", "surrogatepass")) for t in texts)
        h1, h2 = np.frombuffer(digests, "<i8").reshape(-1, 2).T
        yield pa.record_batch([batch["doc_id"], batch["part"], pa.array(h1), pa.array(h2),
                               pa.array([failed_filters(t) for t in texts], pa.int32())],
                              names=["doc_id", "part", "h1", "h2", "failed"])


def failure_counts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``(part, failed, docs, good, toxic)``: documents by language and set of failed filters.

    ``docs(doc_id, text, lang)`` are judged by ``FILTERS``; ``labels(doc_id, quality, toxic)``
    tell which are good or toxic; documents without labels are neither. Of documents with equal
    text, all but the one with the smallest ``doc_id`` (NULL last) fail as copies; so does a
    repeated row. A NULL language is the part ''. Other columns are ignored.
    """
    shared_dir(docs.sparkSession)
    source = docs.select("doc_id", F.coalesce(F.col("lang").cast("string"), F.lit("")).alias("part"), "text")
    marks = labels.groupBy("doc_id").agg(F.max((F.col("quality") == 1).cast("int")).alias("good"),
                                         F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    judged = (source.mapInArrow(_judge, f"doc_id {dict(source.dtypes)['doc_id']}, part string, h1 bigint, "
                                        "h2 bigint, failed int")
              .join(marks, "doc_id", "left").fillna(0, ["good", "toxic"]).checkpoint())

    def count(rows, failed, times):
        return rows.groupBy("part", failed.alias("failed")).agg(
            *(F.sum(F.lit(times) * F.col(c)).cast("bigint").alias(c) for c in ("docs", "good", "toxic")))

    # All count as copies at first; then one document of each text is counted without that mark.
    each = judged.withColumn("docs", F.lit(1))
    first = (each.groupBy("h1", "h2").agg(F.min(F.struct(
        F.col("doc_id").isNull().alias("last"), "doc_id", "part", "failed", "docs", "good", "toxic")).alias("d"))
        .select("d.*"))
    copy = F.col("failed").bitwiseOR(F.lit(COPY))
    parts = count(each, copy, 1).union(count(first, copy, -1)).union(count(first, F.col("failed"), 1))
    return count(parts, F.col("failed"), 1)


def _removals(filters: str):
    """Rows per part, order and step from a part's counts by set of failed filters."""
    n = len(filters)
    orders = np.array(list(permutations(range(n))))
    names = ["".join(filters[f] for f in order) for order in orders]
    position = np.argsort(orders, axis=1)
    every = np.arange(len(orders))[:, None]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, counts in zip(batch["part"], batch["counts"]):
                table = np.array([list(c.values()) for c in counts.as_py()], np.int64)
                fails = (table[:, :1] >> np.arange(n) & 1).astype(bool)
                weights = table[:, 1:]
                step = np.where(fails[:, None, :], position, n).min(axis=2)  # set, order
                removed = np.zeros((len(orders), n + 1, weights.shape[1]), np.int64)
                np.add.at(removed, (every.T, step), weights[:, None, :])
                late = fails[:, orders] & (step[:, :, None] < np.arange(n))  # set, order, step
                alone = weights[:, 0] @ (fails & (fails.sum(axis=1, keepdims=True) == 1))
                shapley = removed[every, position, 0].sum(axis=0)
                docs = removed[:, :n, 0]
                columns = [weights[:, 0].sum() - docs.cumsum(axis=1), docs,
                           np.tensordot(weights[:, 0], late, 1), alone[orders],
                           removed[:, :n, 1], removed[:, :n, 2], shapley[orders]]
                yield pa.record_batch([
                    pa.array([part.as_py()] * orders.size), pa.array(np.repeat(names, n).tolist()),
                    pa.array(np.tile(np.arange(1, n + 1, dtype=np.int32), len(orders))),
                    *(pa.array(c.ravel().astype(np.int64)) for c in columns)],
                    names=["part", "filter_order", "step", *_COUNTS])
    return run


_COUNTS = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]


def interactions(counts: DataFrame, filters: str = FILTERS) -> DataFrame:
    """What each step removes, for every part and every order of ``filters``.

    ``counts(part, failed, docs, good, toxic)`` has documents by the filters that they fail: bit
    i stands for letter i of ``filters``, at most seven letters. The result has a row per part,
    ``filter_order`` and ``step`` from 1: documents ``kept`` after it, ``removed`` by it,
    ``redundant`` (they fail its filter, but were removed before), ``unique_fails`` (they fail only
    this filter), ``good_lost`` and ``toxic_lost`` among the removed, and ``shapley``: what the
    filter removes, summed over all orders. A table without rows gives none.
    """
    if not 1 <= len(set(filters)) == len(filters) <= 7:
        raise ValueError("name one to seven filters with a letter each")
    sets = counts.groupBy("part", "failed").agg(*(F.sum(c).alias(c) for c in ("docs", "good", "toxic")))
    # At most 2^7 sets of filters a part.
    gathered = sets.groupBy("part").agg(F.collect_list(F.struct("failed", "docs", "good", "toxic")).alias("counts"))
    return gathered.mapInArrow(_removals(filters), "part string, filter_order string, step int, "
                               + ", ".join(f"{c} bigint" for c in _COUNTS))
