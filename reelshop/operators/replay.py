"""All change sources applied in one order, each to what the earlier ones left.

Line, status and promotion changes meet only within an order, so orders are replayed on their
own, many at a time. Each order's rows are sorted by seq and read as a stream: a task holds one
order's current lines, never its history. Stock, balances and alerts follow from the payments.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import ROUND_HALF_UP, Decimal

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelshop.functions.columns import MONEY, utc_date

#: What an order's rows bring: its stored state and lines, then changes.
_STEP_DDL = ("orderid bigint, seq bigint, step string, at bigint, customerid bigint, status string, tax decimal(5,2), "
             f"netamount {MONEY}, totalamount {MONEY}, prod_id bigint, price {MONEY}, quantity bigint, promo decimal(5,2)")
_STEPS = [column.split()[0] for column in _STEP_DDL.split(", ")]
#: What a replay gives: rows of kind order, line, payment, taken (units of a payment) and rejected.
_RESULT_DDL = ("kind string, orderid bigint, seq bigint, at bigint, customerid bigint, status string, "
               f"netamount {MONEY}, totalamount {MONEY}, charged {MONEY}, prod_id bigint, price {MONEY}, quantity bigint")
_RESULTS = {name: pa.string() if kind == "string" else pa.int64() if kind == "bigint" else pa.decimal128(18, 6)
            for name, kind in (column.split() for column in _RESULT_DDL.split(", "))}
_CENT = Decimal("0.01")


class _Order:
    """One order while its changes are applied."""

    def __init__(self, orderid: int):
        self.orderid, self.stored, self.lines = orderid, None, {}
        self.status = self.net = self.total = self.paid_at = None
        self.charged = Decimal(0)

    def apply(self, row: dict) -> Iterator[dict]:
        step, product = row["step"], row["prod_id"]
        if step == "order":
            self.stored, self.status = row, row["status"]
            self.net, self.total = row["netamount"], row["totalamount"]
        elif step == "line":
            self.lines.setdefault(product, []).append((row["price"], row["quantity"]))
        elif step in ("remove", "set", "touch"):
            if step != "touch":
                self.lines.pop(product, None)
            if step == "set":
                self.lines[product] = [(row["price"], row["quantity"])]
            self._sum(Decimal(0))
        elif step == "promo":
            self._promote(row["promo"])
        elif step == "status":
            yield from self._change_status(row)

    def _sum(self, empty: Decimal | None) -> None:
        """Net and total from the current lines; ``empty`` stands in if none has a price."""
        if self.stored is None:
            return
        amounts = [p * q for lines in self.lines.values() for p, q in lines if p is not None and q is not None]
        net, tax = sum(amounts) if amounts else empty, self.stored["tax"]
        self.net = None if net is None else net.quantize(_CENT, ROUND_HALF_UP)
        self.total = None if net is None or tax is None else (
            net * (100 + tax) / 100).quantize(_CENT, ROUND_HALF_UP)

    def _promote(self, promo: Decimal | None) -> None:
        if self.stored is None or self.status is not None or not self.lines:
            return
        self.lines = {product: [(None if p is None or promo is None else
                                 (p * (100 - promo) / 100).quantize(_CENT, ROUND_HALF_UP), q) for p, q in lines]
                      for product, lines in self.lines.items()}
        self._sum(None)

    def _change_status(self, row: dict) -> Iterator[dict]:
        paid = row["status"] == "Paid"
        if self.stored is None or paid and self.total is None:
            if paid:
                yield {"kind": "rejected", "orderid": self.orderid, "seq": row["seq"],
                       "status": "missing order" if self.stored is None else "null total"}
            return
        self.status = row["status"]
        if paid:
            self.paid_at, self.charged = row["at"], self.charged + self.total
            same = {"orderid": self.orderid, "seq": row["seq"], "at": row["at"]}
            yield {"kind": "payment", "customerid": self.stored["customerid"], "totalamount": self.total, **same}
            for product, lines in self.lines.items():
                yield {"kind": "taken", "prod_id": product, "quantity": sum(q or 0 for _, q in lines), **same}

    def end(self) -> Iterator[dict]:
        if self.stored is not None:
            yield {"kind": "order", "orderid": self.orderid, "at": self.paid_at, "status": self.status,
                   "netamount": self.net, "totalamount": self.total, "charged": self.charged}
        for product, lines in self.lines.items():
            for price, quantity in lines:
                yield {"kind": "line", "orderid": self.orderid, "prod_id": product, "price": price, "quantity": quantity}


def _replay(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def rows() -> Iterator[dict]:
        order = None
        for batch in batches:
            for row in batch.to_pylist():
                if order is None or order.orderid != row["orderid"]:
                    if order is not None:
                        yield from order.end()
                    order = _Order(row["orderid"])
                yield from order.apply(row)
        if order is not None:
            yield from order.end()

    def batch(found: list[dict]) -> pa.RecordBatch:
        return pa.record_batch([pa.array([r.get(name) for r in found], kind) for name, kind in _RESULTS.items()],
                               names=list(_RESULTS))

    held: list[dict] = []
    for row in rows():
        held.append(row)
        if len(held) == 10_000:
            yield batch(held)
            held = []
    yield batch(held)


def _steps(rows: DataFrame, step: str, order: int = 0, **columns) -> DataFrame:
    """Rows of one kind in the shape of a step; ``order`` puts several steps of one change in order."""
    named = {"step": F.lit(step), **columns}
    kinds = dict(column.split() for column in _STEP_DDL.split(", "))
    return rows.select(*(named.get(c, F.col(c) if c in rows.columns else F.lit(None)).cast(kinds[c]).alias(c)
                         for c in _STEPS), F.lit(order).alias("part"))


def order_steps(orders: DataFrame, line_changes: DataFrame, status_changes: DataFrame,
                promos: DataFrame) -> DataFrame:
    """Every change as a step of each order that it may touch."""
    removed = line_changes.where(F.col("op").isin("u", "d"))
    set_to = line_changes.where(F.col("op").isin("c", "u"))
    status = status_changes.select(
        "seq", F.unix_micros("ts").alias("at"), F.col("after.status").alias("status"),
        F.coalesce(F.col("after.orderid"), F.col("before.orderid")).alias("orderid"))
    # Promotions act on open carts only: orders that begin as one or become one.
    reopened = status.where(F.col("status").isNull()).select("orderid").distinct()
    carts = (orders.join(reopened.withColumn("_reopened", F.lit(True)), "orderid", "left")
             .where(F.col("status").isNull() | F.col("_reopened")).select("orderid", "customerid"))
    return (_steps(removed, "remove", 0, orderid=F.col("before.orderid"), prod_id=F.col("before.prod_id"))
            .union(_steps(set_to, "set", 1, **{c: F.col(f"after.{c}") for c in ("orderid", "prod_id", "price", "quantity")}))
            .union(_steps(line_changes.where("op = 'c' AND before IS NOT NULL"), "touch", 2, orderid=F.col("before.orderid")))
            .union(_steps(line_changes.where("op = 'd' AND after IS NOT NULL"), "touch", 2, orderid=F.col("after.orderid")))
            .union(_steps(status, "status"))
            .union(_steps(promos.join(carts, "customerid"), "promo")))


def replay_orders(orders: DataFrame, lines: DataFrame, steps: DataFrame) -> DataFrame:
    """The outcome of all ``steps`` for the orders that they name, as rows of several kinds.

    ``orders`` have their amounts filled. Each order is one task's work at a time, since every
    step needs the result of the one before.
    """
    named = steps.select("orderid").distinct()
    stored = _steps(orders.join(named, "orderid", "left_semi"), "order", 0, seq=F.lit(-2))
    held = _steps(lines.join(named, "orderid", "left_semi"), "line", 0, seq=F.lit(-1))
    # Stored rows come first, whatever the seq of the first change.
    first = F.when(F.col("step") == "order", 0).when(F.col("step") == "line", 1).otherwise(2)
    return (stored.union(held).union(steps).withColumn("first", first).repartition("orderid")
            .sortWithinPartitions("orderid", "first", "seq", "part").select(*_STEPS)
            .mapInArrow(_replay, _RESULT_DDL))


def replayed_orders(orders: DataFrame, replayed: DataFrame) -> DataFrame:
    """All orders with their final status, date and amounts, and what their payments charged."""
    last = replayed.where("kind = 'order'").select("orderid", F.struct(
        "status", "netamount", "totalamount", "charged", F.timestamp_micros("at").alias("paid")).alias("new"))
    joined = orders.join(last, "orderid", "left")
    changed = F.col("new").isNotNull()
    own = {c: F.when(changed, F.col(f"new.{c}")).otherwise(F.col(c)) for c in ("status", "netamount", "totalamount")}
    own["orderdate"] = F.coalesce(utc_date(F.col("new.paid")), F.col("orderdate"))
    return joined.select(*(own.get(c, F.col(c)).alias(c) for c in orders.columns),
                         F.coalesce("new.charged", F.lit(0)).cast(MONEY).alias("charged"))


def replayed_lines(lines: DataFrame, steps: DataFrame, replayed: DataFrame) -> DataFrame:
    """All order lines: those of replayed orders as they are at the end, the others as stored."""
    new = replayed.where("kind = 'line'").select(*(F.col(c).cast(lines.schema[c].dataType) for c in lines.columns))
    return lines.join(steps.select("orderid").distinct(), "orderid", "left_anti").select(*lines.columns).union(new)
