import re

import datetime as dt
from decimal import Decimal

import pytest

from reelshop.functions import spread
from reelshop.operators import reports as R
from reelshop.operators import reports_sql as S
from reelshop.plans import catalogue as C
from reelshop.plans import reports as P
from reelshop.sources.tables import ShopTables
from tests.conftest import assert_same_rows, duck_rows, sf_dir


def test_top_sales_per_year_matches_sql(spark):
    got = P.top_sales_per_year(spark, sf_dir()).collect()
    assert got
    assert_same_rows(got, duck_rows(S.TOP_SALES_PER_YEAR_SQL))


def test_top_titles_and_movies_match_sql(spark):
    assert_same_rows(P.top_titles_by_country(spark, sf_dir()).collect(),
                     duck_rows(S.TOP_TITLES_BY_COUNTRY_SQL))
    assert_same_rows(P.top_movies_by_country(spark, sf_dir()).collect(),
                     duck_rows(S.TOP_MOVIES_BY_COUNTRY_SQL))


def test_distinct_states_and_status_counts_match_sql(spark):
    assert_same_rows(P.distinct_states(spark, sf_dir()).collect(), duck_rows(S.DISTINCT_STATES_SQL))
    assert_same_rows(P.count_by_status(spark, sf_dir()).collect(), duck_rows(S.COUNT_BY_STATUS_SQL))


def test_top_actors_and_rating_stats_match_sql(spark, out_dir):
    assert_same_rows(P.top_actors_by_genre(spark, sf_dir()).collect(),
                     duck_rows(S.TOP_ACTORS_BY_GENRE_SQL))
    assert_same_rows(P.movie_rating_stats(spark, sf_dir(), out_dir).collect(),
                     duck_rows(S.MOVIE_RATING_STATS_SQL))


def test_movies_bought_together_match_sql(spark):
    got = P.movies_bought_together(spark, sf_dir()).collect()
    assert_same_rows(got, duck_rows(S.MOVIES_BOUGHT_TOGETHER_SQL))
    together = {(r.movieid, r.related_movieid): r.together for r in got}
    assert all(together.get((b, a), n) == n for (a, b), n in together.items())


def test_pairs_of_large_orders_are_all_counted(spark):
    t = ShopTables(spark, sf_dir("sf0.001"))
    tables = t.orderdetail, t.orders, t.products, t.movies
    assert_same_rows(R.movies_bought_together(*tables, stretch=2).collect(), R.movies_bought_together(*tables).collect())


def test_credits_by_country_match_sql_and_the_single_country_report(spark):
    assert_same_rows(C.movie_credits_by_country(spark, sf_dir()).collect(),
                     duck_rows(S.MOVIE_CREDITS_BY_COUNTRY_SQL))
    assert_same_rows(C.movie_credits_by_country(spark, sf_dir(), "USA", 20).drop("country", "pos").collect(),
                     C.movie_credits(spark, sf_dir()).collect())


def test_approx_states_within_error(spark):
    exact = {(c, y): n for c, y, n in duck_rows("""
        SELECT c.country, CAST(year(o.orderdate) AS INT), COUNT(DISTINCT c.state)
        FROM customers c JOIN shoporders o ON o.customerid = c.customerid
        WHERE c.country IS NOT NULL GROUP BY 1, 2""")}
    got = {(r.country, r.year): r.n_states for r in P.distinct_states_approx(spark, sf_dir()).collect()}
    for key, n in exact.items():
        est = got.get(key, 0)
        assert abs(est - n) <= (1 if n < 20 else 0.05 * n), (key, n, est)


def _shop(spark):
    movies = spark.createDataFrame([(1, "A", "1990"), (2, "B", "1991"), (3, "C", "1992")],
                                   "movieid bigint, movietitle string, year string")
    products = spark.createDataFrame([(10, 1, Decimal("1")), (11, 1, Decimal("1")),
                                      (20, 2, Decimal("1")), (30, 3, Decimal("1"))],
                                     "prod_id bigint, movieid bigint, price decimal(18,6)")
    orders = spark.createDataFrame([(100, 1, dt.date(2000, 5, 1), None)],
                                   "orderid bigint, customerid bigint, orderdate date, status string")
    lines = spark.createDataFrame([(100, 10, 2), (100, 11, 3), (100, 20, 5), (100, 30, 4),
                                   (999, 30, 50)],
                                  "orderid bigint, prod_id bigint, quantity int")
    return movies, products, orders, lines


def test_top_sales_keeps_ties_and_ignores_orphan_lines(spark):
    movies, products, orders, lines = _shop(spark)
    got = R.top_sales_per_year(lines, orders, products, movies, 2000, 2000).collect()
    assert sorted((r.year, r.movieid, r.sales) for r in got) == [(2000, 1, 5), (2000, 2, 5)]


def test_titles_merge_namesakes_but_movies_do_not(spark):
    movies = spark.createDataFrame([(1, "Same", "1990"), (2, "Same", "1990"), (3, "Other", "1990")],
                                   "movieid bigint, movietitle string, year string")
    countries = spark.createDataFrame([(1, "USA"), (2, "USA"), (3, "USA"), (3, "USA")],
                                      "movieid bigint, country string")
    products = spark.createDataFrame([(1, 1, Decimal(1)), (2, 2, Decimal(1)), (3, 3, Decimal(1))],
                                     "prod_id bigint, movieid bigint, price decimal(18,6)")
    orders = spark.createDataFrame([(7, 1, dt.date(2000, 1, 1))],
                                   "orderid bigint, customerid bigint, orderdate date")
    lines = spark.createDataFrame([(7, 1, 3), (7, 2, 3), (7, 3, 5)],
                                  "orderid bigint, prod_id bigint, quantity int")
    titles = R.top_titles_by_country(lines, orders, products, movies, countries, "USA", 1).collect()
    assert [(r.movietitle, r.sales) for r in titles] == [("Same", 6)]
    top = R.top_movies_by_country(lines, orders, products, movies, countries, "USA", 1).collect()
    assert [(r.movieid, r.sales) for r in top] == [(3, 5)]


def test_top_actors_counts_director_pairs(spark):
    movies = spark.createDataFrame([(i, f"M{i}", "1998-1999" if i == 1 else str(1990 + i))
                                    for i in range(1, 9)], "movieid bigint, movietitle string, year string")
    genres = spark.createDataFrame([(i, "Drama") for i in range(1, 9)], "movieid bigint, genre string")
    rows = []
    for m in (1, 2, 3):
        rows += [(m, 1, "Actor One", "actor"), (m, 100 + m, f"Dir {m}a", "director"),
                 (m, 200 + m, f"Dir {m}b", "director")]
    for m in (4, 5, 6, 7, 8):
        rows.append((m, 2, "Actor Two", "actor"))
    credits = spark.createDataFrame(rows, "movieid bigint, personid bigint, personname string, role string")
    got = R.top_actors_by_genre(credits, movies, genres).collect()
    assert [(r.actor, r.num, r.debut, r.film) for r in got] == [("Actor One", 6, 1992, "M2")]


def test_count_by_status_reports_zero_and_null(spark):
    orders = spark.createDataFrame([(1, None), (2, "shipped"), (3, "Paid")], "orderid bigint, status string")
    got = {r.status: r.n for r in R.count_by_status(orders).collect()}
    assert got == {None: 1, "Shipped": 0, "Paid": 1, "Processed": 0}


def test_integrity_reports_match_sql(spark):
    from reelshop.operators import integrity_sql as IS
    from reelshop.plans import migration as M
    for sf in ("sf0.01", "odd"):
        assert_same_rows(M.amount_mismatches(spark, sf_dir(sf)).collect(), duck_rows(IS.AMOUNT_MISMATCHES_SQL, sf))
        assert_same_rows(M.status_variants(spark, sf_dir(sf)).collect(), duck_rows(IS.STATUS_VARIANTS_SQL, sf))


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_sales_with_subtotals_match_sql(spark, sf):
    got = P.sales_by_country_genre_year(spark, sf_dir(sf)).collect()
    assert_same_rows(got, duck_rows(S.SALES_BY_COUNTRY_GENRE_YEAR_SQL, sf))
    assert len({r[:6] for r in got}) == len(got)


def test_orders_and_pairs_are_counted_in_parts_of_bounded_size(spark, monkeypatch, capsys):
    monkeypatch.setattr(spread, "ROWS_PER_TASK", 10)
    lines = spark.range(500).selectExpr("id DIV 2 AS orderid", "id % 2 AS prod_id", "1 AS quantity")
    orders = spark.range(250).toDF("orderid")
    products = spark.range(2).selectExpr("id AS prod_id", "id AS movieid")
    movies = spark.range(2).selectExpr("id AS movieid", "'Up' AS movietitle")
    found = R.movies_bought_together(lines, orders, products, movies)
    assert [tuple(r) for r in found.orderBy("movieid").collect()] == [(0, 1, 1, "Up", 250), (1, 1, 0, "Up", 250)]
    found.explain()
    plan = capsys.readouterr().out
    for key in ("orderid", "movieid"):
        assert re.search(rf"hashpartitioning\({key}#\d+L, 50\), REPARTITION_BY_NUM", plan)
