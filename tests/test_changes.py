import json
from collections import defaultdict
from decimal import Decimal

import pytest

from reelshop.functions import spread
from reelshop.operators import accounts as A
from reelshop.operators import changes as C
from reelshop.plans import people
from reelshop.sources.sinks import read_version
from tests import models
from tests.conftest import sf_dir


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def shop(request):
    d = sf_dir(request.param)
    tables = {t: models.rows(f"{d}/{t}.parquet") for t in
              ("shoporders", "orderdetail", "products", "customers", "movies", "ratings",
               "changelog", "userrequests")}
    valid, counts = models.split(tables["changelog"])
    return d, tables, valid, counts


def dec(x):
    return None if x is None else Decimal(str(x))


def test_user_replay_matches_sequential_model(spark, shop, out_dir):
    d, t, _, _ = shop
    outcomes, users = models.replay_users(t["userrequests"])
    final = {r.username: json.loads(r.doc) for r in people.replay_user_commands(spark, d, out_dir).collect()}
    assert final == users
    stored = {r.seq: r.outcome for r in spark.read.parquet(out_dir + "/outcomes").collect()}
    assert stored == outcomes


def test_null_stock_and_null_sales_change_separately(spark):
    products = spark.createDataFrame([(1, 5, None), (2, None, 7), (3, None, None), (4, 1, 1)],
                                     "prod_id bigint, stock bigint, sales bigint")
    units = spark.createDataFrame([(1, 2), (2, 2), (3, 2), (9, 2)], "prod_id bigint, qty bigint")
    assert sorted(tuple(r) for r in C.take_units(products, units).collect()) == [
        (1, 3, None), (2, None, 9), (3, None, None), (4, 1, 1)]


def test_merged_accounts_keep_all_orders_ratings_and_money(spark, shop, out_dir):
    d, t, _, _ = shop
    groups = defaultdict(list)
    for c in t["customers"]:
        email = (c["email"] or "").strip(" ").lower()
        groups[email or c["customerid"]].append(c)
    into = {c["customerid"]: max(x["customerid"] for x in group) for group in groups.values() for c in group}
    want = {max(x["customerid"] for x in group): [len(group), sum(x["balance"] for x in group), sum(x["loyalty"] for x in group), 0, 0]
            for group in groups.values()}
    for table, key, at in (("shoporders", "customerid", 3), ("ratings", "user_id", 4)):
        for r in t[table]:
            if r[key] in into:
                want[into[r[key]]][at] += 1
    got = {r.customerid: list(r[1:]) for r in people.merge_duplicate_customers(spark, d, out_dir).collect()}
    assert got == want and any(v[0] > 1 for v in got.values())
    assert A.account_merges(read_version(spark, out_dir, "customers")).isEmpty()
    assert read_version(spark, out_dir, "shoporders").count() == len(t["shoporders"])


def test_versions_are_compared_in_parts_of_bounded_size(spark, monkeypatch):
    monkeypatch.setattr(spread, "ROWS_PER_TASK", 10)
    old, new = spark.range(300).toDF("orderid"), spark.range(100, 300).toDF("orderid")
    found = C.row_differences(old, new)
    assert {tuple(r) for r in found.collect()} == {(i, -1) for i in range(100)}
    assert found.rdd.getNumPartitions() == 50
