"""Schema migration steps: column evolution, dimensions, keys, line merging, balances."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelshop.functions.columns import BALANCE, seeded_draw
from reelshop.functions.numbering import number_rows
from reelshop.session import shared_dir

RATING_STAT_COLUMNS = {"ratingmean": ("double", 0.0), "ratingcount": ("bigint", 0)}


def evolve_schema(df: DataFrame, add: dict | None = None, drop=(), retype: dict | None = None) -> DataFrame:
    """Add missing columns with defaults, drop columns and change column types.

    A column that already exists is never overwritten, so applying the same evolution
    twice gives the same table.
    """
    out = df.drop(*[c for c in drop if c in df.columns])
    for name, dtype in (retype or {}).items():
        if name in out.columns:
            out = out.withColumn(name, F.col(name).cast(dtype))
    new_cols = {name: F.lit(default).cast(dtype)
                for name, (dtype, default) in (add or {}).items() if name not in out.columns}
    return out.withColumns(new_cols) if new_cols else out


def build_dimension(bridge: DataFrame, col: str, existing: DataFrame | None = None) -> DataFrame:
    """(id, name) for the distinct ``col`` strings of a bridge; known names keep their ids.

    New names take ids max(existing id)+1 onwards, numbered in name order.
    """
    spark = bridge.sparkSession
    names = bridge.select(F.col(col).alias("name")).where(F.col("name").isNotNull()).distinct()
    if existing is None:
        existing = spark.createDataFrame([], "id bigint, name string")
        start = 1
    else:
        existing = existing.select(F.col("id").cast("bigint"), "name")
        top = existing.agg(F.max("id")).first()[0]
        start = (top or 0) + 1
    fresh = names.join(existing.select("name"), "name", "left_anti")
    shared_dir(spark)
    numbered = number_rows(fresh, ["name"], "id", start=start).select("id", "name")
    return existing.unionByName(numbered)


def attach_dimension_key(bridge: DataFrame, dim: DataFrame, col: str, id_col: str,
                         default: int = 0) -> DataFrame:
    """Add ``id_col``: the id of the dimension row named like ``col``, else ``default``."""
    keyed = bridge.join(dim.select(F.col("name").alias(col), F.col("id").alias(id_col)), col, "left")
    return keyed.withColumn(id_col, F.coalesce(F.col(id_col), F.lit(default)).cast("bigint"))


def consolidate_order_lines(orderdetail: DataFrame) -> DataFrame:
    """Merge lines with equal (orderid, prod_id, price) by summing quantity (NULL prices group)."""
    return (orderdetail.groupBy("orderid", "prod_id", "price")
            .agg(F.sum("quantity").cast("bigint").alias("quantity")))


def random_balances(customers: DataFrame, max_balance: int = 200, seed: int = 0) -> DataFrame:
    """Each customer's balance becomes a seeded whole amount in [0, max_balance]."""
    draw = seeded_draw(seed, F.col("customerid"), 0, max_balance)
    return customers.withColumn("balance", draw.cast(BALANCE))


def reopen_orders(orders: DataFrame, order_ids: DataFrame) -> DataFrame:
    """Clear the status of the listed orders, turning them back into open carts."""
    listed = order_ids.select("orderid").distinct().withColumn("_reopen", F.lit(True))
    return (orders.join(listed, "orderid", "left")
            .withColumn("status", F.when(F.col("_reopen"), F.lit(None).cast("string"))
                        .otherwise(F.col("status")))
            .select(*orders.columns))
