import datetime as dt
import json
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from reelshop.operators import changes as C
from tests import models

LINE = "struct<orderid:bigint,prod_id:bigint,price:decimal(18,6),quantity:int>"
ORDERS = "orderid bigint, customerid bigint, orderdate date, status string, tax decimal(5,2), " \
         "netamount decimal(18,6), totalamount decimal(18,6)"

orders_ids = st.integers(1, 3)
products = st.integers(1, 3)
prices = st.one_of(st.none(), st.integers(0, 5000).map(lambda c: Decimal(c) / 1000))
line = st.tuples(orders_ids, products, prices, st.integers(0, 4))
change = st.tuples(st.sampled_from(["c", "u", "d"]), line, line)
slow = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))


@slow
@given(base=st.lists(line, max_size=6), feed=st.lists(change, min_size=1, max_size=8))
def test_line_changes_equal_one_at_a_time(spark, base, feed):
    orders = [(o, 1, dt.date(2020, 1, 1), None, None if o == 3 else Decimal(21), None, None) for o in (1, 2, 3)]
    rows, typed, model_changes = [], [], []
    for seq, (op, before, after) in enumerate(feed, start=1):
        b = None if op == "c" else before
        a = None if op == "d" else after
        typed.append((seq, dt.datetime(2024, 1, 1), op, b, a))
        as_img = (lambda x: None if x is None else dict(zip(("orderid", "prod_id", "price", "quantity"), x)))
        model_changes.append({"source": "orderdetail", "op": op, "before": as_img(b), "after": as_img(a)})
    base_rows = [dict(zip(("orderid", "prod_id", "price", "quantity"), r)) for r in base]
    model_orders = [dict(zip(("orderid", "customerid", "orderdate", "status", "tax", "netamount", "totalamount"), o))
                    for o in orders]
    expected = models.order_totals(model_orders, base_rows, model_changes)
    changes_df = spark.createDataFrame(typed, f"seq bigint, ts timestamp, op string, before {LINE}, after {LINE}")
    lines_df = spark.createDataFrame(base, "orderid bigint, prod_id bigint, price decimal(18,6), quantity int")
    _, got = C.refresh_order_totals(spark.createDataFrame(orders, ORDERS), lines_df, changes_df)
    got = {r.orderid: (r.netamount, r.totalamount) for r in got.collect()}
    assert got == {k: tuple(None if v is None else Decimal(v) for v in pair) for k, pair in expected.items()}


bodies = st.one_of(
    st.none(), st.just("{bad"), st.just("[1, 2]"),
    st.dictionaries(st.sampled_from(["a", "b", "username"]),
                    st.one_of(st.none(), st.integers(0, 9), st.dictionaries(st.just("x"), st.integers(0, 9))),
                    max_size=3).map(json.dumps))
request = st.tuples(st.sampled_from(["u1", "u2"]), st.sampled_from(["PUT", "PATCH", "DELETE", "GET", "POST"]), bodies)


money = st.integers(0, 5000).map(lambda c: Decimal(c) / 1000)
event = st.one_of(
    st.tuples(st.just("orderdetail"), st.sampled_from("cud"), st.tuples(orders_ids, products), st.fixed_dictionaries(
        {"orderid": orders_ids, "prod_id": products, "price": st.one_of(st.none(), money.map(float)),
         "quantity": st.integers(0, 4)})),
    st.tuples(st.just("orders"), st.sampled_from("ud"), st.none(), st.fixed_dictionaries(
        {"orderid": st.integers(1, 4), "status": st.sampled_from([None, "Paid", "Shipped"])})),
    st.tuples(st.just("customers"), st.just("u"), st.none(), st.fixed_dictionaries(
        {"customerid": st.integers(1, 2), "promo": st.sampled_from([None, 0, 10, 33.33])})))
