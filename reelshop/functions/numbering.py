"""Gap-free row numbering without a single-partition window."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def number_rows(df: DataFrame, order_cols: list[str], id_col: str = "rowid",
                start: int = 1, partitions: int | None = None) -> DataFrame:
    """Number rows ``start .. start+n-1`` in ascending order of ``order_cols``.

    Rows are range-partitioned on the order columns, numbered inside each range, and
    shifted by the row count of all earlier ranges. Only the per-range counts (one row
    per partition) meet in one place; rows equal on every order column share a range
    and take consecutive numbers.
    """
    # Without an explicit count, adaptive execution merges small neighbouring ranges,
    # which keeps them in order, so a small table does not spread over empty ranges.
    ranged = (df.repartitionByRange(partitions, *order_cols) if partitions
              else df.repartitionByRange(*order_cols))
    ranged = ranged.withColumn("_range", F.spark_partition_id())
    # Materialise the partitioning once so that numbering and counts see the same ranges.
    ranged = ranged.checkpoint(eager=True)
    in_range = ranged.withColumn(
        "_pos", F.row_number().over(Window.partitionBy("_range").orderBy(*order_cols)))
    offsets = (ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"))
               .withColumn("_offset", F.coalesce(
                   F.sum("_n").over(Window.orderBy("_range")
                                    .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
               .select("_range", "_offset"))
    return (in_range.join(F.broadcast(offsets), "_range")
            .withColumn(id_col, (F.col("_pos") + F.col("_offset") + F.lit(start - 1)).cast("bigint"))
            .drop("_range", "_pos", "_offset"))
