"""Customer-profile and user-record jobs over the tables in ``data_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelshop.operators import accounts as A
from reelshop.operators import profiles as K
from reelshop.operators import recommend as R
from reelshop.operators import users as U
from reelshop.session import run_dir, shared_dir
from reelshop.sources.sinks import read_keyed, write_keyed, write_table, write_version
from reelshop.sources.tables import ShopTables


def customer_profiles(spark: SparkSession, data_dir: str, country: str = "Spain", seed: int = 0,
                      out_dir: str | None = None) -> DataFrame:
    """Build one profile per email of a country's customers and write them."""
    t = ShopTables(spark, data_dir)
    out = run_dir(spark, "customer_profiles", out_dir)
    return write_table(K.customer_profiles(t.customers, country, seed), f"{out}/profiles")


def write_customer_profiles(spark: SparkSession, data_dir: str, country: str = "Spain", seed: int = 0,
                            out_dir: str | None = None) -> DataFrame:
    """Store profiles one record per key, hash-clustered and sorted by key, and read them back."""
    t = ShopTables(spark, data_dir)
    out = run_dir(spark, "write_customer_profiles", out_dir)
    profiles = K.customer_profiles(t.customers, country, seed)
    write_keyed(profiles, "key", f"{out}/profiles")
    return read_keyed(spark, f"{out}/profiles", profiles.schema)


def _profiles_after_visits(spark, data_dir, seed):
    t = ShopTables(spark, data_dir)
    return K.increment_visits(K.customer_profiles(t.customers, "Spain", seed), t.visits)


def increment_visits(spark: SparkSession, data_dir: str, seed: int = 0,
                     out_dir: str | None = None) -> DataFrame:
    """Count every visit into its email's profile and write the updated profiles."""
    out = run_dir(spark, "increment_visits", out_dir)
    return write_table(_profiles_after_visits(spark, data_dir, seed), f"{out}/profiles")


def most_visits(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """The profile with the most visits after counting the visit feed."""
    return K.most_visits(_profiles_after_visits(spark, data_dir, seed))


def lookup_profiles(spark: SparkSession, data_dir: str, emails: DataFrame, seed: int = 0) -> DataFrame:
    """Profiles of many requested emails at once, with found = false for misses."""
    return K.lookup_profiles(_profiles_after_visits(spark, data_dir, seed), emails)


def _commands(spark, data_dir):
    return U.commands(ShopTables(spark, data_dir).userrequests)


def create_users(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Apply the PUT requests from no users; write the users table; return outcomes."""
    out = run_dir(spark, "create_users", out_dir)
    users, outcomes = U.create_users(_commands(spark, data_dir))
    write_table(users, f"{out}/users")
    return outcomes


def patch_users(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Apply the PATCH requests to the created users; write them; return outcomes."""
    out = run_dir(spark, "patch_users", out_dir)
    cmds = _commands(spark, data_dir)
    created, _ = U.create_users(cmds)
    created = write_table(created, f"{out}/created_users")
    users, outcomes = U.patch_users(created, cmds)
    write_table(users, f"{out}/users")
    return outcomes


def delete_users(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Apply the DELETE requests to the created users; write the rest; return outcomes."""
    out = run_dir(spark, "delete_users", out_dir)
    cmds = _commands(spark, data_dir)
    created, _ = U.create_users(cmds)
    created = write_table(created, f"{out}/created_users")
    users, outcomes = U.delete_users(created, cmds)
    write_table(users, f"{out}/users")
    return outcomes


def replay_user_commands(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Replay the whole request log; write final users and one outcome per request."""
    out = run_dir(spark, "replay_user_commands", out_dir)
    shared_dir(spark)
    users, outcomes = U.replay(_commands(spark, data_dir))
    write_table(outcomes, f"{out}/outcomes")
    return write_table(users, f"{out}/users")


def get_users(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Look up the usernames of GET requests in the replayed users."""
    cmds = _commands(spark, data_dir)
    users = replay_user_commands(spark, data_dir, out_dir)
    keys = cmds.where(F.col("method") == "GET").select("username")
    return U.get_users(users, keys)


def upsert_objects_by_body(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """PUT bodies stored per username named in the body; the latest wins."""
    out = run_dir(spark, "upsert_objects_by_body", out_dir)
    objects = U.upsert_objects_by_body(_commands(spark, data_dir))
    write_keyed(objects, "key", f"{out}/objects")
    return read_keyed(spark, f"{out}/objects", objects.schema)


def upsert_objects_by_path(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """PUT bodies stored per username in the request path; the latest wins."""
    out = run_dir(spark, "upsert_objects_by_path", out_dir)
    objects = U.upsert_objects_by_path(_commands(spark, data_dir))
    write_keyed(objects, "key", f"{out}/objects")
    return read_keyed(spark, f"{out}/objects", objects.schema)


def upsert_user_emails(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One email item per username from PUT bodies; the latest wins."""
    out = run_dir(spark, "upsert_user_emails", out_dir)
    items = U.upsert_user_emails(_commands(spark, data_dir))
    write_keyed(items, "username", f"{out}/items")
    return read_keyed(spark, f"{out}/items", items.schema)


def get_user_emails(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Email items of the usernames of GET requests, as JSON or {} when missing."""
    cmds = _commands(spark, data_dir)
    items = upsert_user_emails(spark, data_dir, out_dir)
    keys = cmds.where(F.col("method") == "GET").select("username")
    return U.get_user_emails(items, keys)


def merge_duplicate_customers(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge accounts that share an email and move their orders and ratings to the one that stays.

    Writes the customers, orders, ratings and which account went into which, published together
    (``sources.sinks.read_version``); returns the customers with their numbers of orders and ratings.
    """
    t = ShopTables(spark, data_dir)
    out = run_dir(spark, "merge_duplicate_customers", out_dir)
    merges = A.account_merges(t.customers)
    merged = A.merge_accounts(t.customers, merges)
    tables = write_version(spark, out, {
        "customers": merged.drop("accounts"), "merged": merges, "accounts": merged.select("customerid", "accounts"),
        "shoporders": A.move_rows(t.orders, merges, "customerid"), "ratings": A.move_rows(t.ratings, merges, "user_id")})

    def count(table, key, name):
        return tables[table].groupBy(F.col(key).alias("customerid")).agg(F.count(F.lit(1)).alias(name))

    return (tables["customers"].join(tables["accounts"], "customerid")
            .join(count("shoporders", "customerid", "orders"), "customerid", "left")
            .join(count("ratings", "user_id", "ratings"), "customerid", "left").fillna(0, ["orders", "ratings"])
            .select("customerid", "accounts", "balance", "loyalty", "orders", "ratings"))


def recommend_movies(spark: SparkSession, data_dir: str, k: int = 10, seed: int = 0,
                     out_dir: str | None = None) -> DataFrame:
    """Recommend ``k`` movies that they have not rated to every customer who has rated some.

    The model's errors on held-out ratings are written next to the recommendations, as ``errors``.
    """
    shared_dir(spark)
    t = ShopTables(spark, data_dir)
    out = run_dir(spark, "recommend_movies", out_dir)
    pairs = R.rating_pairs(t.ratings, t.movies, t.customers)
    errors = R.held_out_errors(pairs, seed)
    write_table(spark.createDataFrame(errors, "strength double, error double, plain_error double"), f"{out}/errors")
    if pairs.isEmpty():
        return spark.createDataFrame([], "customerid bigint, pos int, movieid bigint, predicted double")
    strength = min(errors, key=lambda e: e[1])[0] if errors else max(R.STRENGTHS)
    return write_table(R.recommend(pairs, t.ratings, strength, k, seed), f"{out}/recommendations")
