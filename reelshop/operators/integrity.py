"""Key, reference and row checks, and deletes that follow the foreign keys."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelshop.functions.spread import spread_rows
from reelshop.operators.migrate import consolidate_order_lines

# Foreign keys of the shop schema that are checked for orphans: child table and column,
# parent table and column.
SHOP_FOREIGN_KEYS = (
    ("shoporders", "customerid", "customers", "customerid"),
    ("ratings", "user_id", "customers", "customerid"),
    ("ratings", "movie_id", "movies", "movieid"),
    ("moviegenres", "movieid", "movies", "movieid"),
    ("moviecountries", "movieid", "movies", "movieid"),
    ("credits", "movieid", "movies", "movieid"),
    ("orderdetail", "orderid", "shoporders", "orderid"),
)

# Row rules of the ratings table, in reporting order, as SQL conditions.
RATING_RULES = (
    ("rating_not_null", "rating IS NOT NULL"),
    ("rating_range", "rating BETWEEN 1 AND 5"),
)


def _union(frames):
    return reduce(lambda a, b: a.unionByName(b), frames)


def check_unique(df: DataFrame, keys: list[str]) -> DataFrame:
    """Key values held by more than one row, with their row count ``n``."""
    return (df.groupBy(*keys).agg(F.count(F.lit(1)).cast("bigint").alias("n"))
            .where(F.col("n") > 1))


def duplicate_line_keys(orderdetail: DataFrame) -> DataFrame:
    """(orderid, prod_id) pairs that keep several lines after consolidation (prices differ).

    Rows are hash-partitioned on (orderid, prod_id) once; both aggregations then run
    on that partitioning without a second shuffle.
    """
    lines = spread_rows(orderdetail, orderdetail.count(), "orderid", "prod_id")
    merged = consolidate_order_lines(lines)
    return check_unique(merged, ["orderid", "prod_id"])


def check_foreign_key(child: DataFrame, col: str, parent: DataFrame, parent_col: str) -> DataFrame:
    """(key_value, n): non-NULL ``child.col`` values with no parent row, and their row counts.

    Children are counted per key value before the anti-join, so each key crosses the
    shuffle once however many rows repeat it.
    """
    counts = (child.where(F.col(col).isNotNull())
              .groupBy(F.col(col).alias("key_value")).agg(F.count(F.lit(1)).alias("n")))
    parents = parent.select(F.col(parent_col).alias("key_value"))
    return counts.join(parents, "key_value", "left_anti")


def orphan_references(tables: dict[str, DataFrame], foreign_keys=SHOP_FOREIGN_KEYS) -> DataFrame:
    """Orphaned foreign-key values of every listed key, labelled by child table and column."""
    return _union([
        check_foreign_key(tables[child], col, tables[parent], pcol)
        .select(F.lit(child).alias("child_table"), F.lit(col).alias("child_column"),
                F.col("key_value").cast("bigint"), F.col("n").cast("bigint"))
        for child, col, parent, pcol in foreign_keys])


def check_rows(df: DataFrame, rules=RATING_RULES) -> DataFrame:
    """Rows breaking any rule, with ``violations``: the broken rule names in rule order.

    As with a table CHECK, a rule that evaluates to NULL passes.
    """
    flags = F.array_compact(F.array(*[F.when(~F.expr(rule), F.lit(name)) for name, rule in rules]))
    return df.withColumn("violations", flags).where(F.size("violations") > 0)


def cascade_delete(tables: dict[str, DataFrame], movie_ids: DataFrame,
                   cascading=("movies", "moviegenres", "moviecountries"),
                   blocking=("credits", "ratings")):
    """Delete movies and the rows that cascade from them.

    Returns (kept tables, removed counts per table, blockers). Blockers are rows of the
    non-cascading children that still name a deleted movie, counted per movie.
    """
    ids = movie_ids.select(F.col("movieid").cast("bigint")).where(F.col("movieid").isNotNull()).distinct()
    kept, counts = {}, []
    for name in cascading:
        df = tables[name]
        kept[name] = df.join(ids, "movieid", "left_anti")
        counts.append(df.join(ids, "movieid", "left_semi")
                      .agg(F.count(F.lit(1)).cast("bigint").alias("removed"))
                      .select(F.lit(name).alias("table_name"), "removed"))
    deleted = tables["movies"].select("movieid").join(ids, "movieid", "left_semi")
    block_cols = {"credits": "movieid", "ratings": "movie_id"}
    blockers = _union([
        tables[name].select(F.col(block_cols[name]).alias("movieid"))
        .join(deleted, "movieid", "left_semi").groupBy("movieid")
        .agg(F.count(F.lit(1)).cast("bigint").alias("n"))
        .select(F.lit(name).alias("child_table"), F.col("movieid").alias("parent_key"), "n")
        for name in blocking])
    return kept, _union(counts), blockers


def cascade_key_update(tables: dict[str, DataFrame], mapping: DataFrame,
                       cascading=("movies", "moviegenres", "moviecountries")):
    """Carry changed movie ids into the tables that cascade on update.

    Returns (updated tables, changes): one row per table and mapping pair that changed
    rows, with the number of rows changed.
    """
    pairs = mapping.select(F.col("old_movieid").cast("bigint"), F.col("new_movieid").cast("bigint"))
    updated, changes = {}, []
    for name in cascading:
        df = tables[name]
        joined = df.join(pairs, df["movieid"] == pairs["old_movieid"], "left")
        updated[name] = joined.withColumn(
            "movieid", F.coalesce(F.col("new_movieid"), F.col("movieid"))).select(*df.columns)
        changes.append(joined.where(F.col("old_movieid").isNotNull())
                       .groupBy("old_movieid", "new_movieid")
                       .agg(F.count(F.lit(1)).cast("bigint").alias("n"))
                       .select(F.lit(name).alias("table_name"), "old_movieid", "new_movieid", "n"))
    return updated, _union(changes)


def _with_line_counts(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """``orders`` with ``lines``, the number of each order's lines."""
    n = lines.groupBy("orderid").agg(F.count(F.lit(1)).alias("lines"))
    return orders.join(n, "orderid", "left").withColumn("lines", F.coalesce("lines", F.lit(0)))


def cascade_delete_orders(orders: DataFrame, lines: DataFrame, order_ids: DataFrame):
    """Delete orders and their lines: (kept orders, kept lines, deleted(orderid, lines)).

    Ids that no order has are ignored, and lines that name them stay.
    """
    gone = orders.join(order_ids.select("orderid").distinct(), "orderid", "left_semi").select("orderid").distinct()
    return (orders.join(gone, "orderid", "left_anti"), lines.join(gone, "orderid", "left_anti"),
            _with_line_counts(gone, lines.join(gone, "orderid", "left_semi")))


def cascade_order_key_update(orders: DataFrame, lines: DataFrame, mapping: DataFrame):
    """Give orders new ids: (orders, lines, changed(old_orderid, new_orderid, lines)).

    All ids change at once, so two orders may swap theirs.
    """
    pairs = (mapping.select(F.col("old_orderid").cast("bigint").alias("orderid"),
                            F.col("new_orderid").cast("bigint").alias("_new"))
             .join(orders.select("orderid"), "orderid", "left_semi"))

    def renamed(df):
        return df.join(pairs, "orderid", "left").select(
            *(F.coalesce("_new", "orderid").alias(c) if c == "orderid" else F.col(c) for c in df.columns))

    changed = _with_line_counts(pairs, lines.join(pairs, "orderid", "left_semi")).select(
        F.col("orderid").alias("old_orderid"), F.col("_new").alias("new_orderid"), "lines")
    return renamed(orders), renamed(lines), changed


def state_deletions(customers: DataFrame, orders: DataFrame, state: str):
    """Keys removed by purging a state: (customer ids, order ids). Both stay distributed."""
    gone_customers = customers.where(F.col("state") == state).select("customerid")
    gone_orders = orders.join(gone_customers, "customerid", "left_semi").select("orderid")
    return gone_customers, gone_orders


def purge_customers(customers: DataFrame, orders: DataFrame, orderdetail: DataFrame, state: str):
    """Remove a state's customers, their orders and those orders' lines.

    Returns (kept customers, kept orders, kept lines, removed counts per table).
    """
    gone_customers, gone_orders = state_deletions(customers, orders, state)
    kept_customers = customers.where(~F.coalesce(F.col("state") == state, F.lit(False)))
    kept_orders = orders.join(gone_customers, "customerid", "left_anti")
    kept_lines = orderdetail.join(gone_orders, "orderid", "left_anti")
    removed = _union([
        customers.where(F.col("state") == state).agg(F.count(F.lit(1)).alias("removed"))
        .select(F.lit("customers").alias("table_name"), F.col("removed").cast("bigint")),
        orders.join(gone_customers, "customerid", "left_semi").agg(F.count(F.lit(1)).alias("removed"))
        .select(F.lit("shoporders").alias("table_name"), F.col("removed").cast("bigint")),
        orderdetail.join(gone_orders, "orderid", "left_semi").agg(F.count(F.lit(1)).alias("removed"))
        .select(F.lit("orderdetail").alias("table_name"), F.col("removed").cast("bigint")),
    ])
    return kept_customers, kept_orders, kept_lines, removed


def blocked_deletes(customers, orders, orderdetail, ratings, state: str,
                    deleted_tables=("customers", "shoporders", "orderdetail")) -> DataFrame:
    """Surviving rows that would still reference a deleted customer or order.

    Rows are chosen for deletion as a state purge chooses them, but only in
    ``deleted_tables``; ratings are never deleted and so can always block.
    """
    gone_customers, gone_orders = state_deletions(customers, orders, state)
    parts = []
    if "customers" in deleted_tables:
        if "shoporders" not in deleted_tables:
            parts.append(orders.join(gone_customers, "customerid", "left_semi")
                         .groupBy(F.col("customerid").alias("parent_key")).agg(F.count(F.lit(1)).alias("n"))
                         .select(F.lit("shoporders").alias("child_table"), "parent_key", "n"))
        parts.append(ratings.join(gone_customers.withColumnRenamed("customerid", "user_id"),
                                  "user_id", "left_semi")
                     .groupBy(F.col("user_id").alias("parent_key")).agg(F.count(F.lit(1)).alias("n"))
                     .select(F.lit("ratings").alias("child_table"), "parent_key", "n"))
    if "shoporders" in deleted_tables and "orderdetail" not in deleted_tables:
        parts.append(orderdetail.join(gone_orders, "orderid", "left_semi")
                     .groupBy(F.col("orderid").alias("parent_key")).agg(F.count(F.lit(1)).alias("n"))
                     .select(F.lit("orderdetail").alias("child_table"), "parent_key", "n"))
    if not parts:
        return customers.sparkSession.createDataFrame([], "child_table string, parent_key bigint, n bigint")
    return _union(parts).select("child_table", F.col("parent_key").cast("bigint"),
                                F.col("n").cast("bigint"))


KNOWN_STATUSES = ("Paid", "Processed", "Shipped")


def amount_mismatches(orders: DataFrame, orderdetail: DataFrame) -> DataFrame:
    """Orders whose stored net amount is not the sum of price x quantity of their lines.

    Lines with a NULL price are skipped; an order with a stored amount but no priced
    line reports a NULL ``lines_amount``. Lines are summed per order map-side first.
    """
    sums = (orderdetail.where(F.col("price").isNotNull()).groupBy("orderid")
            .agg(F.sum(F.col("price") * F.col("quantity").cast("decimal(10,0)")).cast("decimal(18,6)")
                 .alias("lines_amount")))
    return (orders.where(F.col("netamount").isNotNull()).select("orderid", "netamount")
            .join(sums, "orderid", "left")
            .where(F.col("lines_amount").isNull() | (F.col("lines_amount") != F.col("netamount")))
            .select("orderid", "netamount", "lines_amount",
                    (F.col("netamount") - F.col("lines_amount")).cast("decimal(18,6)").alias("difference")))


def status_variants(orders: DataFrame, known=KNOWN_STATUSES) -> DataFrame:
    """Non-NULL order statuses outside the known values (e.g. other case or spaces), with counts."""
    return (orders.where(F.col("status").isNotNull() & ~F.col("status").isin(*known))
            .groupBy("status").agg(F.count(F.lit(1)).cast("bigint").alias("n")))
