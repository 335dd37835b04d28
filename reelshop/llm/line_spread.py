"""Boilerplate lines: lines that stand on many sites, in many unrelated documents.

How far a line has spread is counted with HyperLogLog sketches, which merge in partial
aggregates, so a line that stands in a third of all documents is no larger than any other.
Only lines whose estimate is too close to the threshold to tell are counted exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from reelshop.llm.rows import row_key
from reelshop.session import shared_dir

#: log2 of a sketch's registers: estimates are within 1.04 / sqrt(2^12) = 1.6 % (one sigma).
SKETCH_BITS = 12
#: Share of the threshold within which an estimate does not decide (four sigma).
DOUBT = 0.065
#: Columns with a document's family, one per hash seed; the seed that tells most apart counts.
FAMILIES = ("family0", "family1", "family2", "family3")


def _lines(docs: DataFrame, site: str, least_chars: int) -> DataFrame:
    """``(row_key, site, at, k1, k2, family0, ...)``: a row per line that is long enough.

    Copies share nearly all of their lines, so the lowest of a document's other lines stands
    for its family. Which line is lowest depends on the seed, so a line that many unrelated
    documents share hides them under few seeds only. Short lines count where there are no others.
    """
    hashed = F.transform(F.split("text", "\n", -1), lambda x: F.struct(
        F.xxhash64(F.trim(x)).alias("k1"), F.length(F.trim(x)).alias("chars"),
        F.xxhash64(F.lit(1), F.trim(x)).alias("k2")))

    def two_lowest(seed):
        def ranks(keep):
            return F.transform(F.filter("lines", keep), lambda x: _rank(x["k1"], seed))
        low = F.array_min(ranks(lambda x: x["chars"] >= least_chars))
        return F.struct(low.alias("low"), F.coalesce(
            F.array_min(F.filter(ranks(lambda x: x["chars"] >= least_chars), lambda r: r != low)),
            F.array_min(ranks(lambda x: (x["chars"] > 0) & (x["chars"] < least_chars))),
            F.lit(0)).alias("next")).alias(FAMILIES[seed])

    families = [F.when(_rank(F.col("line.k1"), seed) == F.col(c)["low"], F.col(c)["next"])
                .otherwise(F.col(c)["low"]).alias(c) for seed, c in enumerate(FAMILIES)]
    return (docs.select(row_key(docs).alias("row_key"), F.col(site).cast("string").alias("site"),
                        hashed.alias("lines"))
            .select("row_key", "site", "lines", *map(two_lowest, range(len(FAMILIES))))
            .select("row_key", "site", *FAMILIES, F.posexplode("lines").alias("at", "line"))
            .where(F.col("line.chars") >= least_chars)
            .select("row_key", "site", "at", "line.k1", "line.k2", *families))


def _rank(key: Column, seed: int) -> Column:
    return F.xxhash64(key, F.lit(seed))


def boilerplate_lines(lines: DataFrame, least_sites: int) -> DataFrame:
    """Keys ``(k1, k2)`` of the lines found on ``least_sites`` sites and in as many families."""
    key = ["k1", "k2"]
    # Written first, so that the joins below can split a line that a third of all texts have.
    frequent = lines.groupBy(key).count().where(F.col("count") >= least_sites).select(key).checkpoint()
    # Joined lines are written too, so that each task first reduces its own share of a line.
    lines = lines.join(frequent, key, "left_semi").select(*key, "site", *FAMILIES).checkpoint()
    spread = lines.groupBy(key).agg(*(
        F.hll_sketch_estimate(F.hll_sketch_agg(c, F.lit(SKETCH_BITS))).alias(c)
        for c in ("site", *FAMILIES))).withColumn("reach", F.least("site", F.greatest(*FAMILIES)))
    spread = spread.where(F.col("reach") >= least_sites * (1 - DOUBT) - 1).checkpoint()
    sure = F.col("reach") > least_sites * (1 + DOUBT) + 1
    doubtful = lines.join(spread.where(~sure).select(key), key, "left_semi").checkpoint()
    sites, *families = [
        doubtful.where(F.col(c).isNotNull()).select(*key, c).distinct().groupBy(key).count()
        .where(F.col("count") >= least_sites).select(key) for c in ("site", *FAMILIES)]
    unrelated = reduce(DataFrame.union, families).distinct()
    return spread.where(sure).select(key).union(sites.join(unrelated, key))


@F.pandas_udf(StringType())
def _without_lines(parts: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
    for texts, drops in parts:
        yield pd.Series([None if t is None else "\n".join(
            x for i, x in enumerate(t.split("\n")) if i not in gone)
            for t, gone in zip(texts, (set() if d is None else set(d) for d in drops))], dtype=object)


def remove_boilerplate(docs: DataFrame, site: str = "source", least_sites: int = 10,
                       least_chars: int = 16, removed: str | None = None) -> DataFrame:
    """``docs`` with all its columns, its texts without boilerplate lines.

    A line (without outer blanks) is boilerplate if it has ``least_chars`` characters or more
    and stands on ``least_sites`` different sites and in as many families of documents. Copies
    of one document are one family, so what only spread by copying whole documents stays;
    documents that share nothing but boilerplate are families of their own.
    All other lines keep their order and form. A document may end up empty; no row is
    dropped. NULL texts stay NULL; a NULL site counts as none; repeated rows are treated
    alike. ``removed`` names a column to add with the numbers of the lines removed.
    """
    shared_dir(docs.sparkSession)
    lines = _lines(docs, site, least_chars).checkpoint()
    found = (lines.join(boilerplate_lines(lines, least_sites), ["k1", "k2"], "left_semi")
             .groupBy("row_key").agg(F.sort_array(F.collect_set("at")).alias("_drop"))
             .select(F.col("row_key.id").alias("_drop_id"), F.col("row_key.text").alias("_drop_text"), "_drop"))
    joined = docs.join(found, docs["doc_id"].eqNullSafe(found["_drop_id"]) & (
        F.xxhash64(F.coalesce(docs["text"], F.lit(""))) == found["_drop_text"]), "left")
    hit = found["_drop"].isNotNull()
    cleaned = F.when(hit, _without_lines(F.when(hit, docs["text"]), found["_drop"])).otherwise(docs["text"])
    order = [cleaned.alias("text") if c == "text" else docs[f"`{c}`"] for c in docs.columns]
    if removed:
        order.append(F.coalesce(found["_drop"], F.array().cast("array<int>")).alias(removed))
    return joined.select(*order)
