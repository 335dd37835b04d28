import datetime as dt
import os
import tempfile

import pandas as pd
import pytest

from reelshop.operators import visits as V
from reelshop.plans import people
from reelshop.sources.schemas import schema_of
from reelshop.streaming import jobs as S
from tests import models
from tests.conftest import assert_same_rows, sf_dir


def _split_feed(table, parts, folder):
    """Write a feed table as ``parts`` files in file order, so a stream sees several batches."""
    df = pd.read_parquet(f"{sf_dir('sf0.001')}/{table}.parquet")
    size = -(-len(df) // parts)
    paths = []
    for i in range(parts):
        p = os.path.join(folder, f"part-{i:03d}.parquet")
        df.iloc[i * size:(i + 1) * size].to_parquet(p, index=False)
        paths.append(p)
    return paths


def _staged(table, parts):
    """Feed files split in two groups: the first arrives before a stop, the rest after."""
    src = tempfile.mkdtemp(prefix="reelshop-feed-src-")
    paths = _split_feed(table, parts, src)
    feed = tempfile.mkdtemp(prefix="reelshop-feed-")
    return paths, feed


def _arrive(paths, feed):
    for p in paths:
        os.link(p, os.path.join(feed, os.path.basename(p)))


def _run_in_two_sessions_of_batches(job, table, parts=4):
    paths, feed = _staged(table, parts)
    out = tempfile.mkdtemp(prefix="reelshop-stream-out-")
    _arrive(paths[:2], feed)
    job(feed_dir=feed, out_dir=out)
    _arrive(paths[2:], feed)
    return job(feed_dir=feed, out_dir=out).collect(), job(feed_dir=feed, out_dir=out).collect()


@pytest.mark.parametrize("stream_job, batch_job, table", [
    (S.stream_visits, people.increment_visits, "visits"),
    (S.stream_user_commands, people.replay_user_commands, "userrequests"),
])
def test_stream_equals_batch_across_restart(spark, stream_job, batch_job, table):
    d = sf_dir("sf0.001")
    after_restart, rerun = _run_in_two_sessions_of_batches(
        lambda **kw: stream_job(spark, d, **kw), table)
    expected = batch_job(spark, d, out_dir=tempfile.mkdtemp(prefix="reelshop-batch-")).collect()
    assert_same_rows(after_restart, expected)
    assert_same_rows(rerun, expected)


@pytest.mark.parametrize("stream_job, batch_job, table", [
    (S.stream_visits, people.increment_visits, "visits"),
    (S.stream_user_commands, people.replay_user_commands, "userrequests"),
])
def test_replayed_batch_changes_nothing(spark, stream_job, batch_job, table):
    d = sf_dir("sf0.001")
    paths, feed = _staged(table, 3)
    _arrive(paths, feed)
    out = tempfile.mkdtemp(prefix="reelshop-stream-out-")
    stream_job(spark, d, feed_dir=feed, out_dir=out).collect()
    commits = os.path.join(out, "_checkpoint", "commits")
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    # Forget that the last batch finished, as after a crash between its writes and its commit.
    for name in (str(last), f".{last}.crc"):
        if os.path.exists(os.path.join(commits, name)):
            os.remove(os.path.join(commits, name))
    replayed = stream_job(spark, d, feed_dir=feed, out_dir=out).collect()
    assert str(last) in os.listdir(commits)
    expected = batch_job(spark, d, out_dir=tempfile.mkdtemp(prefix="reelshop-batch-")).collect()
    assert_same_rows(replayed, expected)


def test_late_payment_settles_only_what_it_touches(spark):
    """The feed is made up: an early payment of one order arrives after later ones of two orders."""
    d = sf_dir("sf0.001")
    read = lambda table: pd.read_parquet(f"{d}/{table}.parquet")
    known = read("orderdetail").merge(read("products")[["prod_id"]], on="prod_id")
    units = known.groupby("orderid")["prod_id"].agg(set)
    orders = read("shoporders").dropna(subset=["totalamount"]).merge(read("customers")[["customerid"]], on="customerid")
    customer = {o: c for o, c in zip(orders.orderid, orders.customerid) if o in units.index}
    one = next(iter(customer))
    other = next(o for o in customer if customer[o] != customer[one] and not units[o] & units[one])

    feed, out = tempfile.mkdtemp(prefix="reelshop-feed-"), tempfile.mkdtemp(prefix="reelshop-stream-out-")
    for payments in ([(5, one), (6, other)], [(2, one)]):
        rows = [(seq, dt.datetime(2024, 1, seq, 12), "orders", "u", f'{{"orderid":{order},"status":"Processed"}}',
                 f'{{"orderid":{order},"status":"Paid"}}') for seq, order in payments]
        spark.createDataFrame(rows, schema_of("changelog")).coalesce(1).write.mode("append").parquet(feed)
        S.stream_payments(spark, d, feed_dir=feed, out_dir=out)
    stamped, stock, charged = (spark.read.parquet(f"{out}/{name}/batch=1").collect()
                               for name in ("shoporders", "inventory", "customers"))
    assert [(r.orderid, r.orderdate) for r in stamped] == [(one, dt.date(2024, 1, 5))]
    assert {r.prod_id for r in stock} == units[one]
    assert [r.customerid for r in charged] == [customer[one]]


@pytest.mark.parametrize("order", [[0, 1, 2], [2, 0, 1]], ids=["in_order", "late_file"])
def test_stream_user_commands_outcomes(spark, order):
    from tests import models
    d = sf_dir("sf0.001")
    paths, feed = _staged("userrequests", 3)
    out = tempfile.mkdtemp(prefix="reelshop-stream-out-")
    for i in order:
        _arrive([paths[i]], feed)
        users = S.stream_user_commands(spark, d, feed_dir=feed, out_dir=out)
    outcomes, expected_users = models.replay_users(models.rows(f"{d}/userrequests.parquet"))
    import json
    assert {r.username: json.loads(r.doc) for r in users.collect()} == expected_users
    assert {r.seq: r.outcome for r in S.user_outcomes(spark, out).collect()} == outcomes


def _aware(rows):
    """Sorted rows with their times in UTC, however they were read."""
    return sorted(tuple(x.astimezone(dt.timezone.utc) if isinstance(x, dt.datetime) else x for x in r) for r in rows)


def test_sessions_do_not_depend_on_the_order_of_arrival(spark):
    d = sf_dir("sf0.001")
    want = models.sessions(models.rows(f"{d}/visits.parquet"), dt.timedelta(minutes=600))
    after_restart, rerun = _run_in_two_sessions_of_batches(
        lambda **kw: S.visit_sessions(spark, d, gap_seconds=36_000, **kw), "visits")
    assert _aware(after_restart) == _aware(rerun) == _aware(want)
    assert any(n > 1 for *_, n in want)
    times = [(1, 0), (2, 50), (3, 29), (4, 59), (5, 90)]  # minutes: the third visit joins the first two
    visits = spark.createDataFrame([("a", dt.datetime(2024, 1, 1, m // 60, m % 60), i) for i, m in times], "email string, ts timestamp, seq int")
    sessions = V.single_visits(visits.where("seq < 3"))
    assert V.merge_sessions(sessions, 1800).count() == 2
    late = V.merge_sessions(V.merge_sessions(sessions, 1800).unionByName(V.single_visits(visits.where("seq > 2"))), 1800)
    assert sorted((r.ended.minute, r.n_visits) for r in late.collect()) == [(30, 1), (59, 4)]


def test_abandoned_carts_match_the_model_across_restart(spark):
    d = sf_dir("sf0.001")
    valid, _ = models.split(models.rows(f"{d}/changelog.parquet"))
    want = models.abandoned_carts(models.rows(f"{d}/shoporders.parquet"), valid, dt.timedelta(days=7))
    after_restart, rerun = _run_in_two_sessions_of_batches(
        lambda **kw: S.abandoned_cart_alerts(spark, d, **kw), "changelog")
    assert _aware(after_restart) == _aware(rerun) == _aware(want) != []
