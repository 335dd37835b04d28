"""Sessions: runs of a visitor's visits with less than a given time between them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def single_visits(visits: DataFrame) -> DataFrame:
    """Each visit with an email as a session of its own."""
    return visits.where(F.col("email").isNotNull()).select(
        "email", F.col("ts").alias("started"), F.col("ts").alias("ended"), F.lit(1).cast("bigint").alias("n_visits"))


def merge_sessions(sessions: DataFrame, gap_seconds: int) -> DataFrame:
    """Join sessions of an email that lie less than the gap apart.

    Sessions that begin in the same stretch of the gap's length belong together, so they are
    summed first, also for an email with very many visits. What is left per email is bounded by
    the time covered, and is joined in order.
    """
    gap = gap_seconds * 1_000_000
    parts = (sessions.groupBy("email", F.floor(F.unix_micros("started") / F.lit(gap)).alias("_stretch"))
             .agg(F.min("started").alias("started"), F.max("ended").alias("ended"), F.sum("n_visits").alias("n_visits")))
    before = Window.partitionBy("email").orderBy("_stretch")
    last = F.max("ended").over(before.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.coalesce(F.unix_micros("started") - F.unix_micros(last) >= gap, F.lit(True)).cast("int")
    return (parts.withColumn("_begins", begins).withColumn("_session", F.sum("_begins").over(before))
            .groupBy("email", "_session")
            .agg(F.min("started").alias("started"), F.max("ended").alias("ended"),
                 F.sum("n_visits").cast("bigint").alias("n_visits"))
            .drop("_session"))
