"""Stream jobs: each keeps one batch job's result current as its feed arrives.

Every job takes ``(spark, data_dir)``; ``feed_dir`` points at a folder of feed files
instead of the table's own file, and ``out_dir`` chooses where outputs, the change log
and the stream checkpoint live. After the feed has been consumed, each job returns its
current result, equal to the matching batch job's over the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelshop.operators import carts
from reelshop.operators import changes as C
from reelshop.operators import profiles as K
from reelshop.operators import users as U
from reelshop.operators import visits as V
from reelshop.operators.pricing import fill_order_amounts
from reelshop.session import run_dir, shared_dir
from reelshop.sources.tables import ShopTables
from reelshop.streaming.feed import (comes_late, log_new_rows, logged, newest_per_key, read_batches,
                                     read_current, read_feed, run_stream, write_batch, write_keyed)


def _typed(changelog: DataFrame, source: str) -> DataFrame:
    return C.typed_changes(C.classify_changes(changelog, source), source)


def _setup(spark, job, out_dir):
    shared_dir(spark)
    out = run_dir(spark, job, out_dir)
    return out, f"{out}/_log", f"{out}/_checkpoint"


def stream_changelog_split(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                           feed_dir: str | None = None) -> DataFrame:
    """Split the change feed per source as it arrives; return counts by source, op, outcome."""
    out, log, ckpt = _setup(spark, "stream_changelog_split", out_dir)

    def on_batch(batch, batch_id):
        classified = C.classify_changes(log_new_rows(batch, log, batch_id)).persist()
        for source in C.SOURCES:
            write_batch(C.typed_changes(classified, source), f"{out}/valid/{source}", batch_id)
        write_batch(classified.where(~F.col("valid")).drop("valid"), f"{out}/quarantined", batch_id)
        write_batch(C.change_counts(classified), f"{out}/counts", batch_id)
        classified.unpersist()

    run_stream(read_feed(spark, data_dir, "changelog", feed_dir), ckpt, on_batch)
    counts = read_batches(spark, f"{out}/counts")
    if counts is None:
        return spark.createDataFrame([], "source string, op string, outcome string, n bigint")
    return (counts.groupBy("source", "op", "outcome")
            .agg(F.sum("n").cast("bigint").alias("n")))


def _keyed_state(spark, path, batch_id, new_latest, keys, values):
    """Merge this batch's latest events with the stored latest events of the same keys."""
    before = read_current(spark, path, keys, before=batch_id)
    merged = new_latest
    if before is not None:
        stored = before.join(new_latest.select(*keys), keys, "left_semi")
        merged = C.reduce_row_events(stored.select(*new_latest.columns).unionByName(new_latest), keys, values)
    write_keyed(merged, path, batch_id, keys)
    return read_current(spark, path, keys, before=batch_id + 1)


def _stored(df, path, batch_id):
    """Write a batch of ``df`` and return it as stored, so that later steps do not compute it again."""
    write_batch(df, path, batch_id)
    return df.sparkSession.read.schema(df.schema).parquet(f"{path}/batch={batch_id}")


def stream_order_totals(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                        feed_dir: str | None = None) -> DataFrame:
    """Keep order totals current as order-line changes arrive.

    The latest event of every changed line key is kept as state; a batch merges its own
    events into it and recomputes the orders it touched from the stored lines and that
    state, without reading the change history.
    """
    out, log, ckpt = _setup(spark, "stream_order_totals", out_dir)
    t = ShopTables(spark, data_dir)
    keys, values = ["orderid", "prod_id"], ["price", "quantity"]

    def on_batch(batch, batch_id):
        new = _typed(log_new_rows(batch, log, batch_id), "orderdetail").persist()
        hit = C.touched(new, "orderid")
        state = _keyed_state(spark, f"{out}/line_state", batch_id,
                             C.latest_row_events(new, keys, values), keys, values)
        lines = _stored(C.apply_latest(t.orderdetail.join(hit, "orderid", "left_semi"),
                                       state.join(hit, "orderid", "left_semi"), keys, values),
                        f"{out}/lines", batch_id)
        totals = C.recompute_order_totals(t.orders.join(hit, "orderid", "left_semi"), lines, hit)
        write_keyed(totals, f"{out}/orders", batch_id, ["orderid"])
        new.unpersist()

    run_stream(read_feed(spark, data_dir, "changelog", feed_dir), ckpt, on_batch)
    return _current(spark, f"{out}/orders", ["orderid"], t.orders.select("orderid", "netamount", "totalamount"))


def stream_rating_stats(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                        feed_dir: str | None = None) -> DataFrame:
    """Keep movie rating statistics current as rating changes arrive (state as for order totals)."""
    out, log, ckpt = _setup(spark, "stream_rating_stats", out_dir)
    t = ShopTables(spark, data_dir)
    keys, values = ["user_id", "movie_id"], ["rating"]

    def on_batch(batch, batch_id):
        new = _typed(log_new_rows(batch, log, batch_id), "ratings").persist()
        hit = C.touched(new, "movie_id")
        state = _keyed_state(spark, f"{out}/rating_state", batch_id,
                             C.latest_row_events(new, keys, values), keys, values)
        ratings = C.apply_latest(t.ratings.join(hit, "movie_id", "left_semi"),
                                 state.join(hit, "movie_id", "left_semi"), keys, values)
        movies = t.movies.join(hit.withColumnRenamed("movie_id", "movieid"), "movieid", "left_semi")
        write_keyed(C.rating_stats_for(movies, ratings, hit), f"{out}/movies", batch_id, ["movieid"])
        new.unpersist()

    run_stream(read_feed(spark, data_dir, "changelog", feed_dir), ckpt, on_batch)
    base = t.movies.select("movieid", F.lit(0.0).alias("ratingmean"), F.lit(0).cast("bigint").alias("ratingcount"))
    return _current(spark, f"{out}/movies", ["movieid"], base)


def _current(spark, path, keys, base, before=None):
    """Newest row(s) per key written by batches before ``before``, else the base rows."""
    changed = read_current(spark, path, keys, before)
    if changed is None:
        return base
    return base.join(changed.select(*keys), keys, "left_anti").unionByName(changed.select(*base.columns))


def stream_payments(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                    feed_dir: str | None = None) -> DataFrame:
    """Settle payments as status changes arrive; return the rejected payments.

    A batch continues from the current orders, stock and balances of the keys it touches and
    writes only those rows. If it holds an earlier seq than one already settled, the orders,
    customers and stock alerts that it touches are settled again from all their changes so
    far; those of other keys stay as they are. Stock and sales are sums, which a late change
    adds to like any other.
    """
    out, log, ckpt = _setup(spark, "stream_payments", out_dir)
    t = ShopTables(spark, data_dir)
    base_products = t.products.select("prod_id", "stock", "sales")
    base_customers = t.customers.select("customerid", "loyalty", "balance")
    lines = t.orderdetail.select("orderid", "prod_id", "quantity")

    def on_batch(batch, batch_id):
        new = _typed(log_new_rows(batch, log, batch_id), "orders").persist()
        late = comes_late(new, f"{out}/settled", batch_id)
        named = (new.select(F.coalesce(F.col("after.orderid"), F.col("before.orderid")).alias("orderid"))
                 .distinct())
        named_lines = _stored(t.orderdetail.join(named, "orderid", "left_semi"), f"{out}/named_lines", batch_id)
        filled = _stored(fill_order_amounts(t.orders.join(named, "orderid", "left_semi"), named_lines),
                         f"{out}/filled_orders", batch_id)
        write_batch(C.judge_status_changes(filled, new), f"{out}/status_changes", batch_id)
        new.unpersist()
        # Whether a change applies does not depend on other changes, so it is judged only once.
        judged = spark.read.parquet(f"{out}/status_changes/batch={batch_id}")
        pays = C.payments(judged)
        write_batch(C.rejected_payments(judged), f"{out}/rejected", batch_id)

        hit_orders = judged.where("applied").select("orderid").distinct()
        hit_customers = pays.select("customerid").distinct()
        hit_products = named_lines.join(pays, "orderid", "left_semi").select("prod_id").distinct()
        inventory = (_current(spark, f"{out}/inventory", ["prod_id"], base_products, batch_id)
                     .join(hit_products, "prod_id", "left_semi"))
        write_keyed(C.consume_inventory(inventory, named_lines, pays), f"{out}/inventory", batch_id, ["prod_id"])

        orders, customers, stocked = filled, base_customers, inventory
        order_changes, charges, sales, sold = judged, pays, pays, named_lines
        if late:
            history = read_batches(spark, f"{out}/status_changes", upto=batch_id).drop("batch")
            order_changes = history.join(hit_orders, "orderid", "left_semi")
            charges = C.payments(history).join(hit_customers, "customerid", "left_semi")
            sales = C.payments(history)
            sold = lines.join(hit_products, "prod_id", "left_semi")
            stocked = base_products.join(hit_products, "prod_id", "left_semi")
            write_batch(hit_products, f"{out}/alerts_restated", batch_id)
        else:
            orders = _current(spark, f"{out}/shoporders", ["orderid"], filled, batch_id)
            customers = _current(spark, f"{out}/customers", ["customerid"], base_customers, batch_id)
        write_keyed(C.stamp_paid_orders(orders.join(hit_orders, "orderid", "left_semi"), order_changes),
                    f"{out}/shoporders", batch_id, ["orderid"])
        write_keyed(C.charge_customers(customers.join(hit_customers, "customerid", "left_semi"), charges),
                    f"{out}/customers", batch_id, ["customerid"])
        write_batch(C.stockout_alerts(stocked, sold, sales), f"{out}/alerts", batch_id)

    run_stream(read_feed(spark, data_dir, "changelog", feed_dir), ckpt, on_batch)
    rejected = read_batches(spark, f"{out}/rejected")
    if rejected is None:
        return spark.createDataFrame([], "seq bigint, orderid bigint, reason string")
    return rejected.drop("batch")


def _current_alerts(spark, out):
    """Stock alerts, without those of batches before their product's alerts were last restated."""
    alerts = read_batches(spark, f"{out}/alerts")
    if alerts is None:
        return spark.createDataFrame([], "seq bigint, prod_id bigint, alert_ts timestamp")
    restated = read_batches(spark, f"{out}/alerts_restated")
    if restated is not None:
        since = restated.groupBy("prod_id").agg(F.max("batch").alias("since"))
        alerts = alerts.join(since, "prod_id", "left").where("since IS NULL OR batch >= since")
    return alerts.select("seq", "prod_id", "alert_ts")


def payment_state(spark: SparkSession, data_dir: str, out_dir: str) -> dict[str, DataFrame]:
    """Current orders, inventory, customers and alerts kept by ``stream_payments`` in ``out_dir``."""
    t = ShopTables(spark, data_dir)
    filled = fill_order_amounts(t.orders, t.orderdetail)
    return {
        "shoporders": _current(spark, f"{out_dir}/shoporders", ["orderid"], filled),
        "inventory": _current(spark, f"{out_dir}/inventory", ["prod_id"],
                              t.products.select("prod_id", "stock", "sales")),
        "customers": _current(spark, f"{out_dir}/customers", ["customerid"],
                              t.customers.select("customerid", "loyalty", "balance")),
        "alerts": _current_alerts(spark, out_dir),
    }


def stream_promos(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                  feed_dir: str | None = None) -> DataFrame:
    """Reprice open-cart lines as promotions arrive; return the current order lines.

    A batch whose promotions all come after those already applied folds only its own
    promotions over the current prices of the touched customers' carts; a batch holding
    an earlier seq re-applies the touched customers' whole logged promotion history.
    """
    out, log, ckpt = _setup(spark, "stream_promos", out_dir)
    t = ShopTables(spark, data_dir)

    def on_batch(batch, batch_id):
        new = C.promo_changes(_typed(log_new_rows(batch, log, batch_id), "customers")).persist()
        hit = new.select("customerid").distinct()
        carts = (t.orders.where(F.col("status").isNull()).join(hit, "customerid", "left_semi")
                 .select("orderid"))
        orders = t.orders.join(carts, "orderid", "left_semi")
        base_lines = t.orderdetail.join(carts, "orderid", "left_semi")
        if comes_late(new, f"{out}/applied", batch_id):
            promos = (C.promo_changes(_typed(logged(spark, log, batch_id), "customers"))
                      .join(hit, "customerid", "left_semi"))
            lines_now = base_lines
        else:
            promos = new
            lines_now = (_current(spark, f"{out}/lines", ["orderid"], t.orderdetail, batch_id)
                         .join(carts, "orderid", "left_semi"))
        lines = C.apply_promos(orders, lines_now, promos)
        write_keyed(lines, f"{out}/lines", batch_id, ["orderid"])
        write_batch(C.promo_order_totals(orders, lines, promos), f"{out}/orders", batch_id)
        write_batch(C.latest_promos(t.customers.join(hit, "customerid", "left_semi"), promos),
                    f"{out}/customers", batch_id)
        new.unpersist()

    run_stream(read_feed(spark, data_dir, "changelog", feed_dir), ckpt, on_batch)
    return _current(spark, f"{out}/lines", ["orderid"], t.orderdetail)


def stream_visits(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                  feed_dir: str | None = None, seed: int = 0, country: str = "Spain") -> DataFrame:
    """Keep per-email visit counters current as visits arrive.

    Counting is additive: each batch adds its own first deliveries to the current counters
    of the emails it touches, so no batch reads the visit history.
    """
    out, log, ckpt = _setup(spark, "stream_visits", out_dir)
    t = ShopTables(spark, data_dir)
    profiles = K.customer_profiles(t.customers, country, seed)
    base = K.add_visits(profiles, spark.createDataFrame([], "email string, added bigint"))

    def on_batch(batch, batch_id):
        counts = K.visit_counts(log_new_rows(batch, log, batch_id))
        hit = counts.select("email")
        current = _current(spark, f"{out}/profiles", ["key"], base, batch_id).join(hit, "email", "left_semi")
        joined = current.join(counts.withColumnRenamed("added", "_new"), "email", "full_outer")
        new = F.coalesce(F.col("_new"), F.lit(0))
        updated = joined.select(
            F.coalesce(F.col("key"), F.concat(F.lit(K.KEY_PREFIX), F.col("email"))).alias("key"), "email",
            "name", "phone", (F.coalesce(F.col("added"), F.lit(0)) + new).cast("bigint").alias("added"),
            (F.coalesce(F.col("visits"), F.lit(0)) + new).cast("bigint").alias("visits"))
        write_keyed(updated.select(*base.columns), f"{out}/profiles", batch_id, ["key"])

    run_stream(read_feed(spark, data_dir, "visits", feed_dir), ckpt, on_batch)
    return _current(spark, f"{out}/profiles", ["key"], base)


def visit_sessions(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                   feed_dir: str | None = None, gap_seconds: int = 1800) -> DataFrame:
    """Group each visitor's visits into sessions as they arrive; a gap of ``gap_seconds`` ends one.

    A batch joins its visits with the sessions so far of the same visitors, so a late visit may
    lengthen a session or join two, and no visit is dropped.
    """
    out, log, ckpt = _setup(spark, "visit_sessions", out_dir)

    def on_batch(batch, batch_id):
        new = V.single_visits(log_new_rows(batch, log, batch_id))
        known = read_current(spark, f"{out}/sessions", ["email"], before=batch_id)
        if known is not None:
            new = new.unionByName(known.join(new.select("email").distinct(), "email", "left_semi"))
        write_keyed(V.merge_sessions(new, gap_seconds), f"{out}/sessions", batch_id, ["email"])

    run_stream(read_feed(spark, data_dir, "visits", feed_dir), ckpt, on_batch)
    sessions = read_current(spark, f"{out}/sessions", ["email"])
    if sessions is None:
        return spark.createDataFrame([], "email string, started timestamp, ended timestamp, n_visits bigint")
    return sessions.select("email", "started", "ended", "n_visits")


def abandoned_cart_alerts(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                          feed_dir: str | None = None, wait_seconds: int = 7 * 86_400) -> DataFrame:
    """Alerts for carts that nobody touched for ``wait_seconds`` after something was put in.

    The events of each order are kept. A batch judges the orders that it names again, so late
    changes may add or withdraw alerts. An alert is due once the feed has passed its time.
    """
    out, log, ckpt = _setup(spark, "abandoned_cart_alerts", out_dir)
    t = ShopTables(spark, data_dir)

    def on_batch(batch, batch_id):
        events = carts.cart_events(C.classify_changes(log_new_rows(batch, log, batch_id))).persist()
        hit = events.select("orderid").distinct()
        known = read_current(spark, f"{out}/events", ["orderid"], before=batch_id)
        if known is not None:
            events = events.unionByName(known.join(hit, "orderid", "left_semi"))
        write_keyed(events, f"{out}/events", batch_id, ["orderid"])
        now = spark.read.parquet(f"{out}/events/batch={batch_id}")
        alerts = carts.possible_alerts(t.orders, now, wait_seconds)
        # An order without alerts has a row of NULLs, which withdraws its earlier ones.
        write_keyed(hit.join(alerts, "orderid", "left"), f"{out}/alerts", batch_id, ["orderid"])
        write_batch(events.agg(F.max("ts").alias("ts")), f"{out}/clock", batch_id)

    run_stream(read_feed(spark, data_dir, "changelog", feed_dir), ckpt, on_batch)
    alerts = read_current(spark, f"{out}/alerts", ["orderid"])
    if alerts is None:
        return spark.createDataFrame([], "orderid bigint, customerid bigint, last_change timestamp, alert_ts timestamp")
    now = read_batches(spark, f"{out}/clock").agg(F.max("ts").alias("_now"))
    return (alerts.join(F.broadcast(now), F.col("alert_ts") < F.col("_now"))
            .select("orderid", "customerid", "last_change", "alert_ts"))


def stream_user_commands(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                         feed_dir: str | None = None) -> DataFrame:
    """Keep user records current as requests arrive; one outcome per request.

    Users are independent of each other. A batch whose requests all come after those
    already replayed continues from the current records of the users it touches; a
    batch holding an earlier seq replays the touched users' whole logged history and
    rewrites their outcomes.
    """
    out, log, ckpt = _setup(spark, "stream_user_commands", out_dir)

    def on_batch(batch, batch_id):
        new = log_new_rows(batch, log, batch_id).persist()
        hit = new.select("username").distinct()
        if comes_late(new, f"{out}/replayed", batch_id):
            history = U.commands(logged(spark, log, batch_id).join(hit, "username", "left_semi"))
            users, outcomes = U.replay(history)
        else:
            stored = read_current(spark, f"{out}/users", ["username"], batch_id)
            current = (stored.where(F.col("doc").isNotNull())
                       .join(hit, "username", "left_semi")) if stored is not None else None
            users, outcomes = U.replay(U.commands(new), current)
        write_keyed(hit.join(users, "username", "left"), f"{out}/users", batch_id, ["username"])
        write_batch(outcomes, f"{out}/outcomes", batch_id)
        new.unpersist()

    run_stream(read_feed(spark, data_dir, "userrequests", feed_dir), ckpt, on_batch)
    current = read_current(spark, f"{out}/users", ["username"])
    if current is None:
        return spark.createDataFrame([], "username string, doc string")
    return current.where(F.col("doc").isNotNull())


def user_outcomes(spark: SparkSession, out_dir: str) -> DataFrame:
    """The current outcome of every request seen by ``stream_user_commands`` in ``out_dir``."""
    return newest_per_key(read_batches(spark, f"{out_dir}/outcomes"), ["seq"])
