"""Applying the shop's change feed: the batch form of its row triggers.

Every function here gives the same result as applying the changes one at a time in
seq order. Changes that replace rows are reduced to the latest event per row key; the
order-dependent ones (stock alerts, balances, compounding promotions) use running sums
per key or a fold over a customer's promotions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelshop.functions.columns import (MONEY, discount_factor, is_json_object, json_value,
                                        line_amount, percent_factor, utc_date)
from reelshop.functions.scan import running_sum
from reelshop.functions.spread import spread_rows
from reelshop.session import shared_dir
from reelshop.sources.schemas import CHANGE_IMAGE_DDL, CHANGE_KEY_FIELDS

SOURCES = tuple(CHANGE_IMAGE_DDL)
_ALL_KEYS = sorted({k for keys in CHANGE_KEY_FIELDS.values() for k in keys})


def _image_ok(text, source) -> F.Column:
    """A present image must be a JSON object whose key fields for its source are JSON integers."""
    keys = F.from_json(text, ", ".join(f"{k} bigint" for k in _ALL_KEYS))
    per_source = F.lit(False)
    for src, fields in CHANGE_KEY_FIELDS.items():
        cond = F.lit(True)
        for f in fields:
            cond = cond & keys[f].isNotNull()
        per_source = F.when(source == src, cond).otherwise(per_source)
    return is_json_object(json_value(text)) & per_source


def classify_changes(changelog: DataFrame, source: str | None = None) -> DataFrame:
    """Changes once per seq, with ``valid`` telling whether they can be applied.

    With ``source``, only that source's changes are kept; the filter runs before the
    deduplication, which is safe because copies of a seq are identical rows.
    """
    if source is not None:
        changelog = changelog.where(F.col("source") == source)
    src, op = F.col("source"), F.col("op")
    before_ok = F.col("before").isNull() | _image_ok(F.col("before"), src)
    after_ok = F.col("after").isNull() | _image_ok(F.col("after"), src)
    needs = (F.when(op == "c", F.col("after").isNotNull())
             .when(op == "u", F.col("after").isNotNull() & F.col("before").isNotNull())
             .when(op == "d", F.col("before").isNotNull())
             .otherwise(F.lit(False)))
    valid = src.isin(*SOURCES) & needs & before_ok & after_ok
    return changelog.dropDuplicates(["seq"]).withColumn("valid", F.coalesce(valid, F.lit(False)))


def typed_changes(classified: DataFrame, source: str) -> DataFrame:
    """Valid changes of one source with typed ``before`` and ``after`` structs."""
    ddl = CHANGE_IMAGE_DDL[source]
    return (classified.where(F.col("valid") & (F.col("source") == source))
            .select("seq", "ts", "op", F.from_json("before", ddl).alias("before"),
                    F.from_json("after", ddl).alias("after")))


def change_counts(classified: DataFrame) -> DataFrame:
    outcome = F.when(F.col("valid"), F.lit("valid")).otherwise(F.lit("quarantined"))
    return (classified.groupBy("source", "op", outcome.alias("outcome"))
            .agg(F.count(F.lit(1)).cast("bigint").alias("n")))


def _row_events(changes: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """Per-key events: a u/d removes the before key, then a c/u sets the after row."""
    removes = changes.where(F.col("op").isin("u", "d")).select(
        "seq", F.lit(0).alias("sub"), *[F.col(f"before.{k}").alias(k) for k in keys],
        F.lit(False).alias("is_set"), *[F.lit(None).alias(v) for v in values])
    sets = changes.where(F.col("op").isin("c", "u")).select(
        "seq", F.lit(1).alias("sub"), *[F.col(f"after.{k}").alias(k) for k in keys],
        F.lit(True).alias("is_set"), *[F.col(f"after.{v}").alias(v) for v in values])
    removes = removes.select(*[F.col(c).cast(sets.schema[c].dataType) for c in sets.columns])
    return removes.unionByName(sets)


def latest_row_events(changes: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """The last event per row key: keys, seq, sub, is_set and the set row's values."""
    return reduce_row_events(_row_events(changes, keys, values), keys, values)


def reduce_row_events(events: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """Keep the latest of several events per key; the order of the inputs does not matter."""
    return (events.groupBy(*keys)
            .agg(F.max_by(F.struct("seq", "sub", "is_set", *values), F.struct("seq", "sub")).alias("e"))
            .select(*keys, "e.seq", "e.sub", "e.is_set", *[F.col(f"e.{v}").alias(v) for v in values]))


def apply_latest(rows: DataFrame, latest: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """Stored rows with every key that has an event replaced by its latest set row (or removed)."""
    kept = rows.join(latest.select(*keys), keys, "left_anti")
    added = latest.where("is_set").select(*keys, *values)
    added = added.select(*[F.col(c).cast(rows.schema[c].dataType) for c in rows.columns])
    return kept.unionByName(added)


def apply_row_changes(rows: DataFrame, changes: DataFrame, keys: list[str], values: list[str]):
    """New table after replacing/removing rows by key; also the latest event per key.

    Only the last event of each key matters, so events are reduced per key (one shuffle
    on the key) and the stored rows of changed keys are swapped out with an anti-join.
    """
    latest = latest_row_events(changes, keys, values)
    return apply_latest(rows, latest, keys, values), latest


def touched(changes: DataFrame, key: str) -> DataFrame:
    return (changes.select(F.col(f"before.{key}").alias(key))
            .unionByName(changes.select(F.col(f"after.{key}").alias(key)))
            .where(F.col(key).isNotNull()).distinct())


def _rounded_totals(sum_col, tax_col):
    net = F.round(sum_col, 2).cast(MONEY)
    total = F.round(sum_col.cast(MONEY) * percent_factor(tax_col), 2).cast(MONEY)
    return net, total


def refresh_order_totals(orders: DataFrame, lines: DataFrame, changes: DataFrame):
    """Apply line changes; recompute net and total of every touched order.

    Returns (new lines, orders(orderid, netamount, totalamount) for every stored order).
    """
    new_lines, _ = apply_row_changes(lines, changes, ["orderid", "prod_id"], ["price", "quantity"])
    return new_lines, recompute_order_totals(orders, new_lines, touched(changes, "orderid"))


def recompute_order_totals(orders: DataFrame, new_lines: DataFrame, hit: DataFrame) -> DataFrame:
    """Orders with net and total recomputed from ``new_lines`` for the ``hit`` order ids."""
    sums = (new_lines.join(hit, "orderid", "left_semi").where(F.col("price").isNotNull())
            .groupBy("orderid").agg(F.sum(line_amount(F.col("price"), F.col("quantity"))).alias("_s")))
    marked = hit.withColumn("_touched", F.lit(True)).join(sums, "orderid", "left")
    s = F.coalesce(F.col("_s"), F.lit(0)).cast(MONEY)
    net, total = _rounded_totals(s, F.col("tax"))
    out = (orders.join(marked, "orderid", "left")
           .select("orderid",
                   F.when(F.col("_touched"), net).otherwise(F.col("netamount")).alias("netamount"),
                   F.when(F.col("_touched"), total).otherwise(F.col("totalamount")).alias("totalamount")))
    return out


def refresh_rating_stats(movies: DataFrame, ratings: DataFrame, changes: DataFrame):
    """Apply rating changes; recompute mean and count of every touched movie.

    Returns (new ratings, movies(movieid, ratingmean, ratingcount)); untouched movies
    keep the migrated 0.0 and 0.
    """
    new_ratings, _ = apply_row_changes(ratings, changes, ["user_id", "movie_id"], ["rating"])
    return new_ratings, rating_stats_for(movies, new_ratings, touched(changes, "movie_id"))


def rating_stats_for(movies: DataFrame, new_ratings: DataFrame, hit: DataFrame) -> DataFrame:
    """Mean and count over ``new_ratings`` for the ``hit`` movies; 0.0 and 0 for the others."""
    stats = (new_ratings.join(hit, "movie_id", "left_semi").where(F.col("rating").isNotNull())
             .groupBy("movie_id").agg(F.sum(F.col("rating").cast("double")).alias("_sum"),
                                      F.count(F.lit(1)).alias("_n")))
    out = (movies.select("movieid").join(stats.withColumnRenamed("movie_id", "movieid"), "movieid", "left")
           .select("movieid", F.coalesce(F.col("_sum") / F.col("_n"), F.lit(0.0)).alias("ratingmean"),
                   F.coalesce(F.col("_n"), F.lit(0)).cast("bigint").alias("ratingcount")))
    return out


def judge_status_changes(filled_orders: DataFrame, changes: DataFrame) -> DataFrame:
    """Status changes with ``applied`` and, for rejected payments, a ``reason``.

    A change applies when its order exists, except a payment ('Paid') of an order whose
    total is NULL: that payment cannot be charged and changes nothing.
    """
    ch = changes.select("seq", "ts", F.coalesce(F.col("after.orderid"), F.col("before.orderid")).alias("orderid"),
                        F.col("after.status").alias("status"))
    known = filled_orders.select("orderid", "customerid", "totalamount", F.lit(True).alias("_exists"))
    j = ch.join(known, "orderid", "left")
    exists = F.coalesce(F.col("_exists"), F.lit(False))
    paying = F.coalesce(F.col("status") == "Paid", F.lit(False))
    applied = exists & ~(paying & F.col("totalamount").isNull())
    reason = (F.when(~paying | applied, F.lit(None).cast("string"))
              .when(~exists, F.lit("missing order")).otherwise(F.lit("null total")))
    return j.select("seq", "ts", "orderid", "customerid", "status", "totalamount",
                    paying.alias("is_payment"), applied.alias("applied"), reason.alias("reason"))


def payments(judged: DataFrame) -> DataFrame:
    """Applied payments: (seq, ts, orderid, customerid, totalamount)."""
    return judged.where(F.col("applied") & F.col("is_payment")).select(
        "seq", "ts", "orderid", "customerid", "totalamount")


def rejected_payments(judged: DataFrame) -> DataFrame:
    return judged.where(F.col("reason").isNotNull()).select("seq", "orderid", "reason")


def stamp_paid_orders(orders: DataFrame, judged: DataFrame) -> DataFrame:
    """Orders with the status of their last applied change, dated to their last payment."""
    applied = judged.where("applied")
    last = applied.groupBy("orderid").agg(
        F.max_by("status", "seq").alias("_status"),
        F.max_by(F.when(F.col("is_payment"), F.col("ts")), F.when(F.col("is_payment"), F.col("seq")))
        .alias("_paid_ts"),
        F.lit(True).alias("_changed"))
    j = orders.join(last, "orderid", "left")
    return j.select(*[
        (F.when(F.col("_changed"), F.col("_status")).otherwise(F.col("status")).alias("status")
         if c == "status" else
         F.coalesce(utc_date(F.col("_paid_ts")), F.col("orderdate")).alias("orderdate")
         if c == "orderdate" else F.col(c))
        for c in orders.columns])


def _paid_lines(pays: DataFrame, consolidated_lines: DataFrame, products: DataFrame) -> DataFrame:
    """(seq, ts, prod_id, qty): units of each stocked product taken by each payment."""
    stocked = products.where(F.col("stock").isNotNull()).select("prod_id")
    return (pays.select("seq", "ts", "orderid")
            .join(consolidated_lines.select("orderid", "prod_id", "quantity"), "orderid")
            .join(stocked, "prod_id", "left_semi")
            .groupBy("seq", "ts", "prod_id").agg(F.sum("quantity").cast("bigint").alias("qty")))


def consume_inventory(products: DataFrame, consolidated_lines: DataFrame, pays: DataFrame) -> DataFrame:
    """Products' stock and sales after every payment took its lines' quantities."""
    per_order = pays.groupBy("orderid").agg(F.count(F.lit(1)).alias("_times"))
    return take_units(products, consolidated_lines.select("orderid", "prod_id", "quantity")
                      .join(per_order, "orderid")
                      .select("prod_id", (F.col("quantity") * F.col("_times")).alias("qty")))


def take_units(products: DataFrame, units: DataFrame) -> DataFrame:
    """Products' stock and sales after ``units(prod_id, qty)`` were sold; a NULL one stays NULL."""
    used = units.groupBy("prod_id").agg(F.sum("qty").cast("bigint").alias("_used"))
    used_or_0 = F.coalesce(F.col("_used"), F.lit(0))
    return products.join(used, "prod_id", "left").select(
        "prod_id", (F.col("stock") - used_or_0).alias("stock"), (F.col("sales") + used_or_0).alias("sales"))


def stockout_alerts(products: DataFrame, consolidated_lines: DataFrame, pays: DataFrame) -> DataFrame:
    """(seq, prod_id, alert_ts) whenever a payment leaves a product's stock at exactly 0."""
    return alerts_of(products, _paid_lines(pays, consolidated_lines, products))


def alerts_of(products: DataFrame, taken: DataFrame) -> DataFrame:
    """Stock alerts of payments that took ``taken(seq, ts, prod_id, qty)``, a row per payment and product."""
    running = running_sum(taken, ["prod_id"], "seq", "qty", "_taken")
    start = products.where(F.col("stock").isNotNull()).select("prod_id", "stock")
    return (running.join(start, "prod_id")
            .where(F.col("stock") - F.col("_taken") == 0)
            .select("seq", "prod_id", F.col("ts").alias("alert_ts")))


def charge_customers(customers: DataFrame, pays: DataFrame) -> DataFrame:
    """Customers' loyalty and balance after every payment, in seq order.

    Loyalty gains floor(5% of the total) per payment. The balance is rounded half away
    from zero to 3 places after each payment. Only a total whose digits past the third
    decimal are exactly 5 (a half-way total) can round either way, and the direction
    depends on the sign of (balance before - total). Totals are never negative, so the
    balance only falls: every payment before the first one with a negative
    (balance - total) rounds half-way totals down, every payment from it on rounds them
    up. Two running sums per customer find that first payment exactly.
    """
    p = pays.where(F.col("customerid").isNotNull()).select("seq", "customerid", "totalamount")
    t = F.col("totalamount")
    floor3 = (F.floor(t * 1000).cast("decimal(24,0)") * F.lit("0.001").cast("decimal(4,3)")).cast("decimal(18,3)")
    up = F.round(t, 3).cast("decimal(18,3)")
    half_way = (t - floor3) == F.lit("0.0005").cast("decimal(5,4)")
    p = p.withColumns({"_up": up, "_down": F.when(half_way, floor3).otherwise(up)})
    p = running_sum(p, ["customerid"], "seq", "_down", "_down_cum")
    p = p.join(customers.select("customerid", "balance"), "customerid")
    below = (F.col("balance") - (F.col("_down_cum") - F.col("_down")) - t) < 0
    p = running_sum(p.withColumn("_below", below.cast("int")), ["customerid"], "seq", "_below", "_crossed")
    charge = F.when(F.col("_crossed") > 0, F.col("_up")).otherwise(F.col("_down"))
    charges = (p.groupBy("customerid")
               .agg(F.sum(charge).alias("_charged"),
                    F.sum(F.floor(t * F.lit("0.05").cast("decimal(3,2)"))).cast("bigint").alias("_points")))
    j = customers.join(charges, "customerid", "left")
    return j.select("customerid",
                    (F.col("loyalty") + F.coalesce(F.col("_points"), F.lit(0))).cast("bigint").alias("loyalty"),
                    (F.col("balance") - F.coalesce(F.col("_charged"), F.lit(0))).cast("decimal(18,3)")
                    .alias("balance"))


def promo_changes(changes: DataFrame) -> DataFrame:
    """(seq, customerid, promo) of each new promotion."""
    return changes.where(F.col("after").isNotNull()).select(
        "seq", F.col("after.customerid").alias("customerid"), F.col("after.promo").alias("promo"))


def apply_promos(orders: DataFrame, orderdetail: DataFrame, promos: DataFrame,
                 chunk: int = 1000) -> DataFrame:
    """Order lines after each promotion repriced its customer's open-cart lines.

    Each step rounds to cents, so promotions compound and must be applied in seq order.
    Each customer's promotions are numbered in seq order (a bucketed running count, so a
    customer with many promotions is still spread over tasks) and gathered into ordered
    lists of at most ``chunk``; lists are folded over the cart lines one chunk index at
    a time, which is a single round unless some customer has more than ``chunk``.
    """
    numbered = running_sum(promos.select("seq", "customerid", "promo").withColumn("_one", F.lit(1)),
                           ["customerid"], "seq", "_one", "_rank")
    lists = (numbered.withColumn("_chunk", F.floor((F.col("_rank") - 1) / F.lit(chunk)))
             .groupBy("customerid", "_chunk")
             .agg(F.sort_array(F.collect_list(F.struct("seq", "promo"))).alias("_plist")))
    shared_dir(promos.sparkSession)
    lists = lists.checkpoint(eager=True)
    carts = (orders.where(F.col("status").isNull()).select("orderid", "customerid")
             .join(promos.select("customerid").distinct(), "customerid", "left_semi"))
    columns = ["orderid", "prod_id", "price", "quantity"]
    untouched = orderdetail.select(*columns).join(carts, "orderid", "left_anti")
    current = orderdetail.select(*columns).join(carts, "orderid")
    rounds = lists.agg(F.max("_chunk")).first()[0]
    for k in range(int(rounds) + 1 if rounds is not None else 0):
        step = lists.where(F.col("_chunk") == k).select("customerid", "_plist")
        folded = F.aggregate("_plist", F.col("price"),
                             lambda acc, x: F.round(acc * discount_factor(x["promo"]), 2).cast(MONEY))
        current = (current.join(step, "customerid", "left")
                   .withColumn("price", F.when(F.col("_plist").isNotNull(), folded).otherwise(F.col("price")))
                   .drop("_plist"))
        if k and k % 8 == 0:
            current = current.checkpoint(eager=True)
    return untouched.unionByName(current.select(*columns))


def latest_promos(customers: DataFrame, promos: DataFrame) -> DataFrame:
    last = promos.groupBy("customerid").agg(F.max_by("promo", "seq").alias("_promo"), F.lit(True).alias("_hit"))
    j = customers.join(last, "customerid", "left")
    return j.select(*[F.when(F.col("_hit"), F.col("_promo")).otherwise(F.col("promo")).alias("promo")
                      if c == "promo" else F.col(c) for c in customers.columns])


def promo_order_totals(orders: DataFrame, repriced_lines: DataFrame, promos: DataFrame) -> DataFrame:
    """Net and total of carts whose customer had a promotion and that have lines."""
    carts = (orders.where(F.col("status").isNull()).select("orderid", "customerid")
             .join(promos.select("customerid").distinct(), "customerid", "left_semi").select("orderid"))
    sums = (repriced_lines.join(carts, "orderid", "left_semi").groupBy("orderid")
            .agg(F.sum(line_amount(F.col("price"), F.col("quantity"))).alias("_s"),
                 F.lit(True).alias("_hit")))
    j = orders.join(sums, "orderid", "left")
    s = F.col("_s").cast(MONEY)
    net, total = _rounded_totals(s, F.col("tax"))
    return j.select("orderid",
                    F.when(F.col("_hit"), net).otherwise(F.col("netamount")).alias("netamount"),
                    F.when(F.col("_hit"), total).otherwise(F.col("totalamount")).alias("totalamount"))


def row_differences(old: DataFrame, new: DataFrame) -> DataFrame:
    """Each distinct row that two versions of a table hold in different numbers, with ``delta``, new minus old.

    Rows need no key and may repeat; NULLs are equal. One aggregation compares the versions, after
    their rows were spread over as many tasks as they need. Both versions are counted first.
    """
    rows = old.count() + new.count()
    both = old.withColumn("delta", F.lit(-1)).unionByName(new.select(*old.columns).withColumn("delta", F.lit(1)))
    return spread_rows(both, rows, *old.columns).groupBy(*old.columns).agg(F.sum("delta").alias("delta")).where("delta != 0")


def apply_differences(old: DataFrame, differences: DataFrame) -> DataFrame:
    """The new version of a table: ``old`` with each row added or removed ``delta`` times."""
    counted = old.withColumn("delta", F.lit(1).cast("bigint")).unionByName(differences)
    return (counted.groupBy(*old.columns).agg(F.sum("delta").alias("_n")).where("_n > 0")
            .select(*old.columns, F.explode(F.sequence(F.lit(1), "_n")).alias("_n")).drop("_n"))
