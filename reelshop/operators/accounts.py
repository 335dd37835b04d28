"""Merging customer accounts that belong to one email."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def account_merges(customers: DataFrame) -> DataFrame:
    """``(customerid, into)`` for every account that goes into another one of the same email.

    Emails are compared without spaces at their ends and in lower case; the largest id stays.
    NULL and blank emails match nothing.
    """
    named = customers.select("customerid", F.lower(F.trim("email")).alias("_email")).where("_email != ''")
    kept = (named.groupBy("_email").agg(F.max("customerid").alias("into"), F.count(F.lit(1)).alias("_n"))
            .where("_n > 1").drop("_n"))
    return named.join(kept, "_email").where("customerid != into").select("customerid", "into")


def merge_accounts(customers: DataFrame, merges: DataFrame) -> DataFrame:
    """The customers that stay, with the balance and loyalty of those that went into them, and ``accounts``."""
    gone = customers.join(merges, "customerid")
    added = gone.groupBy(F.col("into").alias("customerid")).agg(
        F.sum("balance").alias("_balance"), F.sum("loyalty").alias("_loyalty"), F.count(F.lit(1)).alias("_n"))
    sums = {c: (F.col(c) + F.coalesce(f"_{c}", F.lit(0))).cast(customers.schema[c].dataType) for c in ("balance", "loyalty")}
    return (customers.join(merges, "customerid", "left_anti").join(added, "customerid", "left")
            .select(*(sums.get(c, F.col(c)).alias(c) for c in customers.columns),
                    (F.coalesce("_n", F.lit(0)) + 1).cast("bigint").alias("accounts")))


def move_rows(rows: DataFrame, merges: DataFrame, key: str) -> DataFrame:
    """Rows of merged accounts under the account that stays; ``key`` names their customer."""
    new = merges.select(F.col("customerid").alias(key), "into")
    return rows.join(new, key, "left").select(
        *(F.coalesce("into", key).alias(key) if c == key else F.col(c) for c in rows.columns))
