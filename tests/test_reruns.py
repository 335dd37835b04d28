"""Jobs that run again, fail half way, or read tables stored as folders of part files."""

import shutil
from collections import Counter
from datetime import date
from decimal import Decimal

import pandas as pd
import pytest

from reelshop.functions.columns import year_from_text
from reelshop.operators import integrity, migrate
from reelshop.plans import migration
from reelshop.sources import sinks
from reelshop.sources.schemas import SHOP_TABLES, schema_of
from reelshop.sources.tables import check_file_schema
from reelshop.streaming import jobs
from tests.conftest import sf_dir

D = sf_dir("sf0.001")


@pytest.fixture(scope="module")
def folders(spark, tmp_path_factory):
    """The smallest tables with every feed stored as a folder of three part files."""
    out = tmp_path_factory.mktemp("folders")
    for table in SHOP_TABLES:
        if table in ("changelog", "visits", "userrequests"):
            spark.read.parquet(f"{D}/{table}.parquet").repartition(3).write.parquet(f"{out}/{table}.parquet")
        else:
            shutil.copyfile(f"{D}/{table}.parquet", out / f"{table}.parquet")
    return str(out)


def rows(df):
    return Counter(map(tuple, df.collect()))


def test_an_empty_feed_gives_an_empty_result(spark, folders, out_dir):
    shutil.copytree(folders, f"{out_dir}/empty", ignore=shutil.ignore_patterns("changelog.parquet"))
    spark.createDataFrame([], schema_of("changelog")).write.parquet(f"{out_dir}/empty/changelog.parquet")
    assert jobs.stream_changelog_split(spark, f"{out_dir}/empty").count() == 0


def test_every_part_file_is_checked(spark, tmp_path):
    good = pd.read_parquet(f"{D}/ratings.parquet")
    (tmp_path / "ratings.parquet").mkdir()
    spark.read.parquet(f"{D}/ratings.parquet").coalesce(1).write.mode("append").parquet(str(tmp_path / "ratings.parquet"))
    check_file_schema(spark, str(tmp_path / "ratings.parquet"), "ratings")
    good.drop(columns=["rating"]).to_parquet(tmp_path / "ratings.parquet" / "part-9.parquet", index=False)
    with pytest.raises(ValueError, match="missing column rating"):
        check_file_schema(spark, str(tmp_path / "ratings.parquet"), "ratings")


def test_a_rare_json_field_is_found(spark, tmp_path):
    path = tmp_path / "movies.json"
    path.write_text('{"movieid": 1, "movietitle": "x"}\n' * 3000 + '{"movieid": 2, "movietitle": "y", "year": "1999"}\n')
    check_file_schema(spark, str(path), "movies", "json")


def test_a_purge_that_fails_leaves_the_last_one_whole(spark, out_dir, monkeypatch):
    state = spark.read.parquet(f"{D}/customers.parquet").where("state IS NOT NULL").first()["state"]
    migration.purge_state_customers(spark, D, state, out_dir)
    before = {t: rows(sinks.read_version(spark, out_dir, t)) for t in ("customers", "shoporders", "orderdetail")}
    parts = integrity.purge_customers

    def broken(*args):
        customers, orders, lines, removed = parts(*args)
        return customers, orders.selectExpr("*", "raise_error('disk full') AS x"), lines, removed

    monkeypatch.setattr(integrity, "purge_customers", broken)
    with pytest.raises(Exception, match="disk full"):
        migration.purge_state_customers(spark, D, "Elsewhere", out_dir)
    assert {t: rows(sinks.read_version(spark, out_dir, t)) for t in before} == before


@pytest.fixture
def shop(spark):
    """A few orders and lines made up for the test: a repeated line, an orphan and an empty order."""
    orders = spark.createDataFrame([(1, "Paid"), (2, None), (3, "Paid")], "orderid bigint, status string")
    lines = spark.createDataFrame([(1, 7), (1, 7), (2, 8), (9, 8)], "orderid bigint, prod_id bigint")
    return orders, lines


def test_deleting_orders_takes_their_lines(spark, shop):
    ids = spark.createDataFrame([(1,), (1,), (3,), (9,)], "orderid bigint")
    orders, lines, deleted = integrity.cascade_delete_orders(*shop, ids)
    assert rows(orders) == Counter([(2, None)])
    assert rows(lines) == Counter([(2, 8), (9, 8)])
    assert rows(deleted) == Counter([(1, 2), (3, 0)])


def test_orders_can_swap_ids(spark, shop):
    mapping = spark.createDataFrame([(1, 2), (2, 1), (9, 5)], "old_orderid bigint, new_orderid bigint")
    orders, lines, changed = integrity.cascade_order_key_update(*shop, mapping)
    assert rows(orders) == Counter([(2, "Paid"), (1, None), (3, "Paid")])
    assert rows(lines) == Counter({(2, 7): 2, (1, 8): 1, (9, 8): 1})
    assert rows(changed) == Counter([(1, 2, 2), (2, 1, 1)])


def test_order_jobs_by_default(spark, out_dir):
    orders, lines = (spark.read.parquet(f"{sf_dir('sf0.01')}/{t}.parquet") for t in ("shoporders", "orderdetail"))
    deleted = migration.cascade_delete_orders(spark, sf_dir("sf0.01"), out_dir=out_dir)
    left = sinks.read_version(spark, out_dir, "orderdetail").count()
    assert left + sum(r["lines"] for r in deleted.collect()) == lines.count()
    top = max(orders.agg({"orderid": "max"}).first()[0], lines.agg({"orderid": "max"}).first()[0])
    pairs = migration.cascade_order_key_update(spark, sf_dir("sf0.01")).orderBy("old_orderid").collect()
    assert [r.new_orderid for r in pairs] == list(range(top + 1, top + 1 + orders.count()))
    clash = spark.createDataFrame([(pairs[0].old_orderid, pairs[1].old_orderid)], "old_orderid bigint, new_orderid bigint")
    with pytest.raises(ValueError, match="same id"):
        migration.cascade_order_key_update(spark, sf_dir("sf0.01"), clash)


def test_movie_deletes_and_key_changes_cascade(spark):
    tables = {"movies": spark.createDataFrame([(1, "a"), (2, "b")], "movieid bigint, movietitle string"),
              "moviegenres": spark.createDataFrame([(1, "x"), (1, "x"), (2, "y")], "movieid bigint, genre string"),
              "moviecountries": spark.createDataFrame([(2, "z")], "movieid bigint, country string"),
              "credits": spark.createDataFrame([(1,), (1,), (2,)], "movieid bigint"),
              "ratings": spark.createDataFrame([(2,)], "movie_id bigint")}
    kept, removed, blockers = integrity.cascade_delete(tables, spark.createDataFrame([(1,), (5,)], "movieid bigint"))
    assert {n: rows(df) for n, df in kept.items()} == {
        "movies": Counter([(2, "b")]), "moviegenres": Counter([(2, "y")]), "moviecountries": Counter([(2, "z")])}
    assert rows(removed) == Counter([("movies", 1), ("moviegenres", 2), ("moviecountries", 0)])
    assert rows(blockers) == Counter([("credits", 1, 2)])
    updated, changed = integrity.cascade_key_update(
        tables, spark.createDataFrame([(1, 2), (2, 1)], "old_movieid bigint, new_movieid bigint"))
    assert rows(updated["moviegenres"]) == Counter({(2, "x"): 2, (1, "y"): 1})
    assert rows(changed.where("table_name = 'moviegenres'")) == Counter([("moviegenres", 1, 2, 2), ("moviegenres", 2, 1, 1)])


def test_reopened_orders_lose_only_their_status(spark):
    orders = spark.createDataFrame([(1, "Paid", date(2020, 1, 1), Decimal(3)), (2, "Shipped", None, None)],
                                   "orderid bigint, status string, orderdate date, netamount decimal(18,6)")
    got = migrate.reopen_orders(orders, spark.createDataFrame([(1,), (1,), (4,)], "orderid bigint"))
    assert rows(got) == Counter([(1, None, date(2020, 1, 1), Decimal(3)), (2, "Shipped", None, None)])


def test_a_line_end_after_the_year_is_not_a_year(spark):
    texts = spark.createDataFrame([("1998",), ("1998\n",)], "y string")
    assert [r[0] for r in texts.select(year_from_text(texts.y)).collect()] == [1998, None]
