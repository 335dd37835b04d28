"""Column expressions for years, money, seeded draws and JSON bodies."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,6)"
BALANCE = "decimal(18,3)"


def year_from_text(col: Column) -> Column:
    """The year as an int when the text is exactly four ASCII digits, else NULL."""
    return F.when(col.rlike(r"^[0-9]{4}\z"), col.cast("int"))


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def year_range(date_col: Column, first_year: int, last_year: int) -> Column:
    """Half-open date range for the inclusive years, so that Parquet can skip row groups."""
    return ((date_col >= F.lit(f"{first_year:04d}-01-01").cast("date"))
            & (date_col < F.lit(f"{last_year + 1:04d}-01-01").cast("date")))


def percent_factor(pct: Column) -> Column:
    """1 + pct/100 as an exact decimal (multiplying by 0.01 keeps decimal arithmetic)."""
    return (F.lit(100).cast("decimal(3,0)") + pct) * F.lit("0.01").cast("decimal(3,2)")


def discount_factor(pct: Column) -> Column:
    """1 - pct/100 as an exact decimal."""
    return (F.lit(100).cast("decimal(3,0)") - pct) * F.lit("0.01").cast("decimal(3,2)")


def line_amount(price: Column, quantity: Column) -> Column:
    return price * quantity.cast("decimal(10,0)")


def to_money(col: Column, scale: int = 6) -> Column:
    """Round half away from zero to ``scale`` places and store as decimal(18,6)."""
    return F.round(col, scale).cast(MONEY)


def seeded_draw(seed: int, key: Column, low: int, high: int) -> Column:
    """A whole number in [low, high] that depends only on the seed and the key.

    md5 of "<seed>:<key>" spreads evenly and is available in other engines too, so
    a draw can be checked outside Spark.
    """
    text = F.concat(F.lit(f"{seed}:"), key.cast("string"))
    bits = F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")
    return (F.pmod(bits, F.lit(high - low + 1)) + F.lit(low)).cast("bigint")


def json_value(text: Column) -> Column:
    """The parsed JSON value of a text as a variant, NULL when it does not parse."""
    return F.try_parse_json(text)


def is_json_object(variant: Column) -> Column:
    """True when a parsed variant is a JSON object (never NULL)."""
    return F.coalesce(F.schema_of_variant(variant).startswith("OBJECT<"), F.lit(False))


def json_object_fields(variant: Column) -> Column:
    """map<string, variant> of an object's top-level fields; JSON nulls stay as values."""
    return F.try_variant_get(variant, "$", "map<string,variant>")
