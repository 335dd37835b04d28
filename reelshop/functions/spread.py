"""Hash partitions whose number follows the rows, so that no task has to hold very many."""

from __future__ import annotations

from pyspark.sql import DataFrame

#: Rows that one task aggregates or sorts.
ROWS_PER_TASK = 500_000


def spread_rows(df: DataFrame, rows: int, *keys: str) -> DataFrame:
    """``df``, which has about ``rows`` rows, hash-partitioned by ``keys`` into parts of bounded size.

    Narrow rows take only a few bytes each while they are shuffled, so partitions merged up to the
    usual number of bytes would hold more rows than an aggregation can keep in memory.
    """
    return df.repartition(max(df.sparkSession.sparkContext.defaultParallelism, -(-rows // ROWS_PER_TASK)), *keys)
