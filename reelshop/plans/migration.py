"""Migration, backfill, integrity and delete jobs over the shop tables in ``data_dir``.

Jobs that change a table write the new version under ``out_dir`` (a fresh folder in the
session's shared directory when omitted) and return what they wrote, read back.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelshop.functions.numbering import number_rows
from reelshop.operators import integrity as I
from reelshop.operators import migrate as M
from reelshop.operators import pricing as PR
from reelshop.session import run_dir, shared_dir
from reelshop.sources.sinks import row_count, write_table, write_version
from reelshop.sources.tables import ShopTables


def consolidate_order_lines(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge repeated order lines and write them as the new order-line table."""
    t = ShopTables(spark, data_dir)
    out = run_dir(spark, "consolidate_order_lines", out_dir)
    return write_table(M.consolidate_order_lines(t.orderdetail), f"{out}/orderdetail")


def fill_order_amounts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Backfill missing order amounts and write the filled orders table."""
    t = ShopTables(spark, data_dir)
    out = run_dir(spark, "fill_order_amounts", out_dir)
    return write_table(PR.fill_order_amounts(t.orders, t.orderdetail), f"{out}/shoporders")


def historical_line_prices(spark: SparkSession, data_dir: str, as_of_year: int = 2024,
                           out_dir: str | None = None) -> DataFrame:
    """Reprice every order line to its deflated current price and write the lines."""
    t = ShopTables(spark, data_dir)
    out = run_dir(spark, "historical_line_prices", out_dir)
    lines = PR.historical_prices(t.orderdetail, t.orders, t.products, as_of_year)
    return write_table(lines, f"{out}/orderdetail")


def evolve_movie_schema(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                        drop=(), retype: dict | None = None) -> DataFrame:
    """Add the rating statistic columns to movies (default zero) and write movies."""
    t = ShopTables(spark, data_dir)
    out = run_dir(spark, "evolve_movie_schema", out_dir)
    evolved = M.evolve_schema(t.movies, M.RATING_STAT_COLUMNS, drop, retype)
    return write_table(evolved, f"{out}/movies")


def _dimension_job(spark, data_dir, table, col, name, existing, out_dir):
    t = ShopTables(spark, data_dir)
    out = run_dir(spark, f"build_{name}_dimension", out_dir)
    dim = M.build_dimension(getattr(t, table), col, existing)
    return write_table(dim, f"{out}/{name}_dimension")


def build_genre_dimension(spark: SparkSession, data_dir: str, existing: DataFrame | None = None,
                          out_dir: str | None = None) -> DataFrame:
    """Write the genre dimension (id, name), keeping ids of names already known."""
    return _dimension_job(spark, data_dir, "moviegenres", "genre", "genre", existing, out_dir)


def build_country_dimension(spark: SparkSession, data_dir: str, existing: DataFrame | None = None,
                            out_dir: str | None = None) -> DataFrame:
    """Write the country dimension (id, name), keeping ids of names already known."""
    return _dimension_job(spark, data_dir, "moviecountries", "country", "country", existing, out_dir)


def attach_genre_keys(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Key the movie-genre bridge by a genre dimension built from an empty start."""
    t = ShopTables(spark, data_dir)
    out = run_dir(spark, "attach_genre_keys", out_dir)
    dim = write_table(M.build_dimension(t.moviegenres, "genre"), f"{out}/genres")
    keyed = M.attach_dimension_key(t.moviegenres, dim, "genre", "genreid")
    return write_table(keyed.select("movieid", "genre", "genreid"), f"{out}/moviegenres")


def number_genre_rows(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Give every movie-genre row a gap-free serial key in (movieid, genre) order."""
    t = ShopTables(spark, data_dir)
    out = run_dir(spark, "number_genre_rows", out_dir)
    shared_dir(spark)
    numbered = number_rows(t.moviegenres, ["movieid", "genre"], "rowid")
    return write_table(numbered.select("movieid", "genre", "rowid"), f"{out}/moviegenres")


def random_customer_balances(spark: SparkSession, data_dir: str, max_balance: int = 200,
                             seed: int = 0, out_dir: str | None = None) -> DataFrame:
    """Set every balance to a seeded whole amount in [0, max_balance] and write customers."""
    t = ShopTables(spark, data_dir)
    out = run_dir(spark, "random_customer_balances", out_dir)
    written = write_table(M.random_balances(t.customers, max_balance, seed), f"{out}/customers")
    return written.select("customerid", "balance")


def duplicate_rating_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """(user, movie) pairs with more than one rating row."""
    t = ShopTables(spark, data_dir)
    return I.check_unique(t.ratings, ["user_id", "movie_id"])


def duplicate_line_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """(order, product) pairs that keep several lines after consolidation."""
    t = ShopTables(spark, data_dir)
    return I.duplicate_line_keys(t.orderdetail)


def run_shop_migration(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run every migration step, write each migrated table and report its size."""
    t = ShopTables(spark, data_dir)
    out = run_dir(spark, "run_shop_migration", out_dir)
    movies = write_table(M.evolve_schema(t.movies, M.RATING_STAT_COLUMNS), f"{out}/movies")
    lines = write_table(M.consolidate_order_lines(t.orderdetail), f"{out}/orderdetail")
    genres = write_table(M.build_dimension(t.moviegenres, "genre"), f"{out}/genres")
    countries = write_table(M.build_dimension(t.moviecountries, "country"), f"{out}/countries")
    mg = write_table(M.attach_dimension_key(t.moviegenres, genres, "genre", "genreid"),
                     f"{out}/moviegenres")
    mc = write_table(M.attach_dimension_key(t.moviecountries, countries, "country", "countryid"),
                     f"{out}/moviecountries")
    rating_dups = write_table(I.check_unique(t.ratings, ["user_id", "movie_id"]),
                              f"{out}/rating_key_violations")
    line_dups = write_table(I.check_unique(lines, ["orderid", "prod_id"]), f"{out}/line_key_violations")
    reports = [row_count(movies, "movies"), row_count(lines, "orderdetail"),
               row_count(genres, "genres"), row_count(countries, "countries"),
               row_count(mg, "moviegenres"), row_count(mc, "moviecountries"),
               row_count(rating_dups, "rating_key_violations"),
               row_count(line_dups, "line_key_violations")]
    return reduce(lambda a, b: a.unionByName(b), reports)


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Foreign-key values of the shop schema without a parent row, with row counts."""
    t = ShopTables(spark, data_dir)
    tables = {name: getattr(t, name) for name in
              ("movies", "moviegenres", "moviecountries", "credits", "customers",
               "shoporders", "orderdetail", "ratings")}
    return I.orphan_references(tables)


def row_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings breaking the NOT NULL or range rule, with the broken rule names."""
    t = ShopTables(spark, data_dir)
    return I.check_rows(t.ratings).select("user_id", "movie_id", "rating", "violations")


def cascade_delete_movies(spark: SparkSession, data_dir: str, movie_ids: DataFrame,
                          out_dir: str | None = None) -> DataFrame:
    """Delete movies with their genre and country rows; write tables and blockers."""
    t = ShopTables(spark, data_dir)
    out = run_dir(spark, "cascade_delete_movies", out_dir)
    tables = {n: getattr(t, n) for n in ("movies", "moviegenres", "moviecountries", "credits", "ratings")}
    kept, removed, blockers = I.cascade_delete(tables, movie_ids)
    for name, df in kept.items():
        write_table(df, f"{out}/{name}")
    write_table(blockers, f"{out}/blockers")
    return write_table(removed, f"{out}/removed")


def cascade_movie_key_update(spark: SparkSession, data_dir: str, mapping: DataFrame,
                             out_dir: str | None = None) -> DataFrame:
    """Change movie ids by ``mapping`` (old_movieid, new_movieid) in the cascading tables."""
    t = ShopTables(spark, data_dir)
    out = run_dir(spark, "cascade_movie_key_update", out_dir)
    tables = {n: getattr(t, n) for n in ("movies", "moviegenres", "moviecountries")}
    updated, changes = I.cascade_key_update(tables, mapping)
    for name, df in updated.items():
        write_table(df, f"{out}/{name}")
    return write_table(changes, f"{out}/changes")


def purge_state_customers(spark: SparkSession, data_dir: str, state: str,
                          out_dir: str | None = None) -> DataFrame:
    """Remove a state's customers, orders and lines; report rows removed per table.

    The three tables are written to a folder of this run, which is published last: read them
    with ``sources.sinks.read_version``, which never gives an unfinished purge.
    """
    t = ShopTables(spark, data_dir)
    out = run_dir(spark, "purge_state_customers", out_dir)
    kc, ko, kl, removed = I.purge_customers(t.customers, t.orders, t.orderdetail, state)
    return write_version(spark, out, {
        "customers": kc, "shoporders": ko, "orderdetail": kl, "removed": removed})["removed"]


def cascade_delete_orders(spark: SparkSession, data_dir: str, order_ids: DataFrame | None = None,
                          out_dir: str | None = None) -> DataFrame:
    """Delete orders with their lines; return each deleted order and its number of lines.

    By default the orders go whose customer does not exist. The remaining tables are
    published together (``sources.sinks.read_version``).
    """
    t = ShopTables(spark, data_dir)
    out = run_dir(spark, "cascade_delete_orders", out_dir)
    if order_ids is None:
        order_ids = t.orders.join(t.customers.select("customerid"), "customerid", "left_anti").select("orderid")
    orders, lines, deleted = I.cascade_delete_orders(t.orders, t.orderdetail, order_ids)
    return write_version(spark, out, {"shoporders": orders, "orderdetail": lines, "deleted": deleted})["deleted"]


def cascade_order_key_update(spark: SparkSession, data_dir: str, mapping: DataFrame | None = None,
                             out_dir: str | None = None) -> DataFrame:
    """Give orders new ids and carry them into the lines; return each pair and its number of lines.

    ``mapping`` has ``old_orderid`` and ``new_orderid``; by default all orders move, in order,
    to the ids after the largest in use. A mapping that gives two orders one id is refused.
    """
    t = ShopTables(spark, data_dir)
    out = run_dir(spark, "cascade_order_key_update", out_dir)
    if mapping is None:
        top = (t.orders.select("orderid").union(t.orderdetail.select("orderid"))
               .agg(F.coalesce(F.max("orderid"), F.lit(0))).first()[0])
        mapping = number_rows(t.orders.select(F.col("orderid").alias("old_orderid")), ["old_orderid"],
                              "new_orderid", start=top + 1)
    orders, lines, changed = I.cascade_order_key_update(t.orders, t.orderdetail, mapping)
    if not orders.groupBy("orderid").count().where("count > 1").isEmpty():
        raise ValueError("the mapping gives two orders the same id")
    return write_version(spark, out, {"shoporders": orders, "orderdetail": lines, "changed": changed})["changed"]


def blocked_customer_deletes(spark: SparkSession, data_dir: str, state: str,
                             deleted_tables=("customers", "shoporders", "orderdetail")) -> DataFrame:
    """Surviving rows that would still reference customers or orders deleted for a state."""
    t = ShopTables(spark, data_dir)
    return I.blocked_deletes(t.customers, t.orders, t.orderdetail, t.ratings, state, deleted_tables)


def reopen_orders(spark: SparkSession, data_dir: str, order_ids: DataFrame,
                  out_dir: str | None = None) -> DataFrame:
    """Clear the status of the listed orders and write the orders table."""
    t = ShopTables(spark, data_dir)
    out = run_dir(spark, "reopen_orders", out_dir)
    return write_table(M.reopen_orders(t.orders, order_ids), f"{out}/shoporders")


def amount_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders whose stored net amount disagrees with their order lines."""
    t = ShopTables(spark, data_dir)
    return I.amount_mismatches(t.orders, t.orderdetail)


def status_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order statuses that match none of the known values, with their counts."""
    t = ShopTables(spark, data_dir)
    return I.status_variants(t.orders)
