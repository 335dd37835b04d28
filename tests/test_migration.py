import datetime as dt
from decimal import Decimal

import pytest

from reelshop.functions import spread
from reelshop.functions.numbering import number_rows
from reelshop.operators import changes as C
from reelshop.operators import integrity as I
from reelshop.operators import migrate as M
from reelshop.operators import profiles as K
from reelshop.plans import catalogue, migration, reports
from reelshop.sources.tables import ShopTables
from tests.conftest import sf_dir

ORDERS = "orderid bigint, customerid bigint, orderdate date, status string, tax decimal(5,2), " \
         "netamount decimal(18,6), totalamount decimal(18,6)"
LINES = "orderid bigint, prod_id bigint, price decimal(18,6), quantity int"


def test_dimension_keeps_known_ids_and_numbers_new_names(spark):
    bridge = spark.createDataFrame([(1, "Drama"), (2, "Action"), (3, "Drama"), (4, "action")],
                                   "movieid bigint, genre string")
    existing = spark.createDataFrame([(1, "Drama")], "id bigint, name string")
    got = sorted((r.id, r.name) for r in M.build_dimension(bridge, "genre", existing).collect())
    assert got[0] == (1, "Drama") and sorted(i for i, _ in got) == [1, 2, 3]
    keyed = M.attach_dimension_key(bridge, M.build_dimension(bridge, "genre"), "genre", "genreid")
    ids = {r.genre: r.genreid for r in keyed.collect()}
    assert len(set(ids.values())) == 3 and 0 not in ids.values()


def test_row_numbers_are_gap_free_in_key_order(spark):
    rows = [(m % 7, g) for m in range(200) for g in ("b", "a")] + [(3, "a")] * 5
    df = spark.createDataFrame(rows, "movieid bigint, genre string")
    got = sorted((r.rowid, r.movieid, r.genre) for r in number_rows(df, ["movieid", "genre"], "rowid", partitions=4).collect())
    assert [r[0] for r in got] == list(range(1, len(rows) + 1))
    assert [(m, g) for _, m, g in got] == sorted(rows)


def test_evolve_schema_is_idempotent(spark):
    movies = spark.createDataFrame([(1, "A", "1990")], "movieid bigint, movietitle string, year string")
    once = M.evolve_schema(movies, M.RATING_STAT_COLUMNS)
    twice = M.evolve_schema(once.withColumn("ratingcount", once["ratingcount"] + 5), M.RATING_STAT_COLUMNS)
    assert once.collect()[0].ratingcount == 0 and twice.collect()[0].ratingcount == 5


def test_consolidation_and_duplicate_line_keys(spark):
    lines = spark.createDataFrame([(1, 5, Decimal(10), 1), (1, 5, Decimal(10), 2), (1, 5, Decimal(12), 1),
                                   (1, 6, None, 1), (1, 6, None, 0)], LINES)
    got = sorted((r.prod_id, r.price, r.quantity) for r in M.consolidate_order_lines(lines).collect()
                 if r.price is not None)
    assert got == [(5, Decimal("10.000000"), 3), (5, Decimal("12.000000"), 1)]
    assert [(r.orderid, r.prod_id, r.n) for r in I.duplicate_line_keys(lines).collect()] == [(1, 5, 2)]


def test_line_trigger_rounds_total_from_unrounded_net(spark):
    orders = spark.createDataFrame([(1, 1, dt.date(2022, 1, 1), None, Decimal(50), None, None)], ORDERS)
    lines = spark.createDataFrame([], LINES)
    changes_ = spark.createDataFrame(
        [(1, dt.datetime(2024, 1, 1), "c", None, (1, 5, Decimal("1.005"), 1))],
        "seq bigint, ts timestamp, op string, before struct<orderid:bigint,prod_id:bigint,price:decimal(18,6),quantity:int>, "
        "after struct<orderid:bigint,prod_id:bigint,price:decimal(18,6),quantity:int>")
    _, out = C.refresh_order_totals(orders, lines, changes_)
    assert [(r.netamount, r.totalamount) for r in out.collect()] == [(Decimal("1.010000"), Decimal("1.510000"))]


def test_purge_and_blockers(spark):
    customers = spark.createDataFrame([(1, "S"), (2, "T"), (3, None)], "customerid bigint, state string")
    orders = spark.createDataFrame([(10, 1), (11, 2)], "orderid bigint, customerid bigint")
    lines = spark.createDataFrame([(10, 5), (10, 5), (11, 5)], "orderid bigint, prod_id bigint")
    ratings = spark.createDataFrame([(1, 7)], "user_id bigint, movie_id bigint")
    kc, ko, kl, removed = I.purge_customers(customers, orders, lines, "S")
    assert {r.table_name: r.removed for r in removed.collect()} == {"customers": 1, "shoporders": 1, "orderdetail": 2}
    assert kc.count() == 2 and ko.count() == 1 and kl.count() == 1
    _, _, _, none = I.purge_customers(customers, orders, lines, "nowhere")
    assert {r.removed for r in none.collect()} == {0}
    blockers = I.blocked_deletes(customers, orders, lines, ratings, "S", ("customers",))
    assert sorted((r.child_table, r.parent_key, r.n) for r in blockers.collect()) == [("ratings", 1, 1), ("shoporders", 1, 1)]


def test_orphans_and_row_rules(spark):
    tables = {name: spark.createDataFrame([], "movieid bigint") for name in ("moviegenres", "moviecountries", "credits")}
    tables["movies"] = spark.createDataFrame([(1,)], "movieid bigint")
    tables["customers"] = spark.createDataFrame([(1,)], "customerid bigint")
    tables["shoporders"] = spark.createDataFrame([(10, 2), (11, None), (12, 2)], "orderid bigint, customerid bigint")
    tables["ratings"] = spark.createDataFrame([(1, 1, None), (1, 9, Decimal(6))], "user_id bigint, movie_id bigint, rating decimal(3,2)")
    tables["orderdetail"] = spark.createDataFrame([(10,), (99,)], "orderid bigint")
    got = sorted((r.child_table, r.child_column, r.key_value, r.n) for r in I.orphan_references(tables).collect())
    assert got == [("orderdetail", "orderid", 99, 1), ("ratings", "movie_id", 9, 1), ("shoporders", "customerid", 2, 2)]
    bad = sorted((r.movie_id, tuple(r.violations)) for r in I.check_rows(tables["ratings"]).collect())
    assert bad == [(1, ("rating_not_null",)), (9, ("rating_range",))]


def test_profiles_and_visits(spark):
    customers = spark.createDataFrame([(1, "A", "B", "x@e", "1", "Spain"), (2, "C", "D", "x@e", "2", "Spain"),
                                       (3, "E", "F", "y@e", "3", "Peru")],
                                      "customerid bigint, firstname string, lastname string, email string, phone string, country string")
    profiles = K.customer_profiles(customers, "Spain", 7)
    rows = profiles.collect()
    assert [(r.key, r.name, r.phone) for r in rows] == [("customers:x@e", "C D", "2")]
    assert 1 <= rows[0].visits <= 99 and rows[0].visits == K.customer_profiles(customers, "Spain", 7).collect()[0].visits
    # made-up visit feed for the test
    visits = spark.createDataFrame([(1, "x@e"), (1, "x@e"), (2, "new@e"), (3, None)], "seq bigint, email string")
    got = {r.email: (r.name, r.added) for r in K.increment_visits(profiles, visits).collect()}
    assert got == {"x@e": ("C D", 1), "new@e": (None, 1)}


def test_balances_spread_evenly(spark):
    customers = spark.range(20000).withColumnRenamed("id", "customerid")
    counts = [r["count"] for r in M.random_balances(customers, 9, 3).groupBy("balance").count().collect()]
    assert len(counts) == 10 and all(1000 <= c <= 4000 for c in counts)


def _counted_visits(spark, data_dir):
    t = ShopTables(spark, data_dir)
    return K.add_visits(K.customer_profiles(t.customers, "Spain", 0), K.visit_counts(t.visits))


def _rating_stats(spark, data_dir):
    t = ShopTables(spark, data_dir)
    return C.refresh_rating_stats(t.movies, t.ratings, C.typed_changes(
        C.classify_changes(t.changelog, "ratings"), "ratings"))[1]


# Operators rather than jobs that return what they wrote: a written table's plan is a scan.
PLAN_CHECKED = [reports.top_sales_per_year, reports.top_actors_by_genre, migration.orphan_references,
                catalogue.related_movies, catalogue.most_related_movies, catalogue.collaboration_pairs,
                _counted_visits, _rating_stats]


@pytest.mark.parametrize("job", PLAN_CHECKED, ids=lambda j: j.__name__)
def test_plans_have_no_cartesian_product_or_python_udf(spark, job, capsys):
    df = job(spark, sf_dir("sf0.001"))
    capsys.readouterr()
    df.explain("formatted")
    plan = capsys.readouterr().out
    assert "Exchange" in plan or "Checkpoint" in plan or "RDD" in plan
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan, bad


def test_half_way_totals_round_by_the_balance_sign(spark):
    import random
    from reelshop.operators import changes as C
    from tests.models import rnd
    rng = random.Random(5)
    rows, pays, expected = [], [], {}
    seq = 0
    for cid in range(1, 30):
        start = Decimal(rng.randint(0, 3000)) / 100
        rows.append((cid, 0, start))
        bal, pts = start, 0
        for _ in range(rng.randint(1, 12)):
            seq += 1
            total = Decimal(rng.randint(0, 900_000)) / 1000 + (Decimal("0.0005") if rng.random() < 0.6 else 0)
            pays.append((seq, cid, total))
            bal = rnd(bal - total, 3)
            pts += int(total * Decimal("0.05"))
        expected[cid] = (pts, bal)
    customers = spark.createDataFrame(rows, "customerid bigint, loyalty bigint, balance decimal(18,3)")
    payments = spark.createDataFrame(pays, "seq bigint, customerid bigint, totalamount decimal(18,6)")
    got = {r.customerid: (r.loyalty, r.balance) for r in C.charge_customers(customers, payments).collect()}
    assert got == expected


def test_paid_orders_are_dated_in_utc_whatever_the_session_zone(spark):
    from reelshop.operators import changes as C
    orders = spark.createDataFrame([(1, 1, dt.date(2020, 1, 1), None, Decimal(21), Decimal(1), Decimal(1))], ORDERS)
    ts = dt.datetime(2024, 3, 1, 23, 30, tzinfo=dt.timezone.utc)
    changes_ = spark.createDataFrame([(1, ts, "u", (1, None), (1, "Paid"))],
                                     "seq bigint, ts timestamp, op string, before struct<orderid:bigint,status:string>, "
                                     "after struct<orderid:bigint,status:string>")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        judged = C.judge_status_changes(orders, changes_)
        got = C.stamp_paid_orders(orders, judged).collect()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert (got.status, got.orderdate) == ("Paid", dt.date(2024, 3, 1))


def test_promotions_compound_in_order_across_chunks(spark):
    from reelshop.operators import changes as C
    orders = spark.createDataFrame([(1, 7, dt.date(2020, 1, 1), None, Decimal(21), None, None),
                                    (2, 7, dt.date(2020, 1, 1), "Paid", Decimal(21), None, None)], ORDERS)
    lines = spark.createDataFrame([(1, 5, Decimal(100), 1), (1, 6, None, 1), (2, 5, Decimal(100), 1)], LINES)
    promos = spark.createDataFrame([(3, 7, Decimal(10)), (1, 7, Decimal(10)), (9, 7, Decimal(0)),
                                    (12, 7, Decimal("33.33")), (4, 8, Decimal(50))],
                                   "seq bigint, customerid bigint, promo decimal(5,2)")
    expected = Decimal(100)
    for p in (Decimal(10), Decimal(10), Decimal(0), Decimal("33.33")):
        expected = (expected * (1 - p / 100)).quantize(Decimal("0.01"), rounding="ROUND_HALF_UP")
    for chunk in (1, 2, 1000):
        got = sorted(((r.orderid, r.prod_id), r.price) for r in C.apply_promos(orders, lines, promos, chunk).collect())
        assert got == [((1, 5), expected), ((1, 6), None), ((2, 5), Decimal("100.000000"))]


def test_line_keys_are_checked_in_parts_of_bounded_size(spark, monkeypatch):
    monkeypatch.setattr(spread, "ROWS_PER_TASK", 10)
    lines = spark.range(500).selectExpr("id DIV 2 AS orderid", "id DIV 500 AS prod_id", "CAST(id AS decimal(18,6)) AS price",
                                        "1 AS quantity")
    found = I.duplicate_line_keys(lines)
    assert found.count() == 250 and found.rdd.getNumPartitions() == 50
