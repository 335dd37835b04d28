"""A bounded sample of labelled documents for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def bounded_sample(rows: DataFrame, by: str, most: int) -> DataFrame:
    """About ``most`` rows (all, if there are fewer), spread evenly over the values of ``by``.

    Rows are chosen by a hash of ``doc_id``, so the sample is the same on every run.
    """
    counts = rows.groupBy(by).agg(F.count(F.lit(1)).alias("_n"))
    share = counts.select(F.col(by).alias("_by"), (
        F.lit(most) / F.greatest(F.count(F.lit(1)).over(Window.partitionBy(F.lit(0))), F.lit(1)) / F.col("_n")).alias("_share"))
    draw = F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1 << 20)) / (1 << 20)
    return (rows.join(F.broadcast(share), F.col(by) == F.col("_by")).where(draw < F.col("_share"))
            .drop("_by", "_share"))
