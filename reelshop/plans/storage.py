"""Loading the raw shop files and laying tables out for their common filters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelshop.session import run_dir
from reelshop.sources.sinks import write_clustered
from reelshop.sources.tables import load_shop_tables as _load, read_table


def load_shop_tables(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                     fmt: str = "parquet") -> DataFrame:
    """Check and copy the twelve shop files (Parquet, CSV or JSON) into tables; report rows per table."""
    return _load(spark, data_dir, run_dir(spark, "load_shop_tables", out_dir), fmt=fmt)


def write_clustered_orders(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                           table_name: str | None = None) -> DataFrame:
    """Rewrite orders partitioned by order year and sorted by status, with statistics.

    Year filters prune partitions; status and date filters skip row groups by their
    min/max statistics, since rows are sorted by status inside each year.
    """
    out = run_dir(spark, "write_clustered_orders", out_dir)
    orders = read_table(spark, data_dir, "shoporders")
    with_year = orders.withColumn("order_year", F.year("orderdate").cast("int"))
    name = write_clustered(with_year, f"{out}/shoporders", ["order_year"], ["status", "orderdate"],
                           table_name)
    return spark.table(name).select(*orders.columns, "order_year")
