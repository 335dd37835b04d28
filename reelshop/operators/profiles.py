"""Keyed customer profiles and their visit counters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelshop.functions.columns import seeded_draw

KEY_PREFIX = "customers:"


def customer_profiles(customers: DataFrame, country: str = "Spain", seed: int = 0) -> DataFrame:
    """One profile per distinct email of a country's customers; the highest customerid wins.

    Grouping by email runs a partial max_by on the map side, so an email shared by many
    rows still reaches the shuffle as one row per task.
    """
    best = (customers.where((F.col("country") == country) & F.col("email").isNotNull())
            .groupBy("email")
            .agg(F.max_by(F.struct("firstname", "lastname", "phone"), F.col("customerid")).alias("p")))
    key = F.concat(F.lit(KEY_PREFIX), F.col("email"))
    return best.select(key.alias("key"), "email",
                       F.concat(F.col("p.firstname"), F.lit(" "), F.col("p.lastname")).alias("name"),
                       F.col("p.phone").alias("phone"),
                       seeded_draw(seed, key, 1, 99).alias("visits"))


def visit_counts(visits: DataFrame) -> DataFrame:
    """(email, added): distinct visit seqs per exact email; redelivered copies count once."""
    return (visits.where(F.col("email").isNotNull())
            .groupBy("email").agg(F.count_distinct("seq").cast("bigint").alias("added")))


def add_visits(profiles: DataFrame, counts: DataFrame) -> DataFrame:
    """Add counted visits to profiles; unknown emails get a bare profile starting at 0."""
    joined = profiles.join(counts, "email", "full_outer")
    added = F.coalesce(F.col("added"), F.lit(0)).cast("bigint")
    return joined.select(F.coalesce(F.col("key"), F.concat(F.lit(KEY_PREFIX), F.col("email"))).alias("key"),
                         "email", "name", "phone", added.alias("added"),
                         (F.coalesce(F.col("visits"), F.lit(0)) + added).cast("bigint").alias("visits"))


def increment_visits(profiles: DataFrame, visits: DataFrame) -> DataFrame:
    return add_visits(profiles, visit_counts(visits))


def most_visits(profiles: DataFrame) -> DataFrame:
    """The profile with the most visits (ties to the smallest email); none if all are 0."""
    return (profiles.where(F.col("visits") > 0).orderBy(F.desc("visits"), F.asc("email"))
            .limit(1).select("email", "visits"))


def lookup_profiles(profiles: DataFrame, emails: DataFrame) -> DataFrame:
    """Look up many emails at once; a miss is a row with found = false."""
    wanted = emails.select("email").where(F.col("email").isNotNull()).distinct()
    hits = profiles.select("email", "name", "phone", "visits", F.lit(True).alias("_hit"))
    return (wanted.join(hits, "email", "left")
            .select("email", F.coalesce(F.col("_hit"), F.lit(False)).alias("found"),
                    "name", "phone", "visits"))
