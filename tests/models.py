"""Plain-Python models that apply changes one at a time, for checking the Spark jobs."""

import json
import math
from collections import defaultdict
from decimal import ROUND_FLOOR, ROUND_HALF_UP, Decimal

import pandas as pd

KEYS = {"orderdetail": ("orderid", "prod_id"), "ratings": ("user_id", "movie_id"),
        "orders": ("orderid",), "customers": ("customerid",)}


def rnd(x, places):
    return x.quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP)


def _none(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT:
        return None
    return v


def rows(path):
    df = pd.read_parquet(path)
    return [{k: _none(v) for k, v in r.items()} for r in df.to_dict("records")]


def parse_image(text, source):
    if text is None:
        return None, True
    try:
        obj = json.loads(text, parse_float=Decimal)
    except ValueError:
        return None, False
    if not isinstance(obj, dict):
        return None, False
    for k in KEYS[source]:
        v = obj.get(k)
        if not isinstance(v, int) or isinstance(v, bool):
            return None, False
    return obj, True


def split(changelog):
    """Changes once per seq in seq order: (valid list of dicts, counts by (source, op, outcome))."""
    seen, valid, counts = set(), [], defaultdict(int)
    for c in sorted(changelog, key=lambda r: r["seq"]):
        if c["seq"] in seen:
            continue
        seen.add(c["seq"])
        ok = c["source"] in KEYS and c["op"] in ("c", "u", "d")
        before = after = None
        if ok:
            need_after = c["op"] in ("c", "u")
            need_before = c["op"] in ("u", "d")
            ok = (not need_after or c["after"] is not None) and (not need_before or c["before"] is not None)
            before, b_ok = parse_image(c["before"], c["source"])
            after, a_ok = parse_image(c["after"], c["source"])
            ok = ok and b_ok and a_ok
        counts[(c["source"], c["op"], "valid" if ok else "quarantined")] += 1
        if ok:
            valid.append(dict(c, before=before, after=after))
    return valid, dict(counts)


def apply_rows(table, changes, source, keys, values, touch_key=None):
    """Dict key -> list of row dicts after applying the source's changes in seq order."""
    touch_key = touch_key or keys[0]
    state = defaultdict(list)
    for r in table:
        state[tuple(r[k] for k in keys)].append(r)
    touched = set()
    for c in changes:
        if c["source"] != source:
            continue
        for img in (c["before"], c["after"]):
            if img is not None:
                touched.add(img[touch_key])
        if c["op"] in ("u", "d"):
            state.pop(tuple(c["before"][k] for k in keys), None)
        if c["op"] in ("c", "u"):
            a = c["after"]
            state[tuple(a[k] for k in keys)] = [{**{k: a[k] for k in keys}, **{v: a.get(v) for v in values}}]
    return state, touched


def order_totals(orders, lines, changes):
    state, touched = apply_rows(lines, changes, "orderdetail", ("orderid", "prod_id"), ("price", "quantity"))
    per_order = defaultdict(lambda: Decimal(0))
    for key, rs in state.items():
        for r in rs:
            if r["price"] is not None:
                per_order[key[0]] += Decimal(str(r["price"])) * int(r["quantity"])
    out = {}
    for o in orders:
        if o["orderid"] in touched:
            s = per_order[o["orderid"]]
            total = None if o["tax"] is None else rnd(s * (1 + Decimal(str(o["tax"])) / 100), 2)
            out[o["orderid"]] = (rnd(s, 2), total)
        else:
            out[o["orderid"]] = (o["netamount"], o["totalamount"])
    return out


def rating_stats(movies, ratings, changes):
    state, touched = apply_rows(ratings, changes, "ratings", ("user_id", "movie_id"), ("rating",), "movie_id")
    sums = defaultdict(list)
    for key, rs in state.items():
        for r in rs:
            if r["rating"] is not None:
                sums[key[1]].append(float(r["rating"]))
    out = {}
    for m in movies:
        vals = sums[m["movieid"]] if m["movieid"] in touched else []
        out[m["movieid"]] = (sum(vals) / len(vals) if vals else 0.0, len(vals))
    return out


def filled_totals(orders, lines):
    sums = defaultdict(lambda: None)
    for r in lines:
        if r["price"] is not None:
            prev = sums[r["orderid"]] or Decimal(0)
            sums[r["orderid"]] = prev + Decimal(str(r["price"])) * int(r["quantity"])
    out = {}
    for o in orders:
        net = o["netamount"] if o["netamount"] is not None else sums.get(o["orderid"])
        total = o["totalamount"]
        if total is None and net is not None and o["tax"] is not None:
            total = rnd(Decimal(str(net)) * (1 + Decimal(str(o["tax"])) / 100), 6)
        out[o["orderid"]] = total
    return out


def settle(customers, orders, lines, products, changes):
    totals = filled_totals(orders, lines)
    by_id = {o["orderid"]: o for o in orders}
    status = {o["orderid"]: o["status"] for o in orders}
    date = {o["orderid"]: o["orderdate"] for o in orders}
    merged = defaultdict(lambda: defaultdict(int))
    for r in lines:
        merged[r["orderid"]][(r["prod_id"], r["price"])] += int(r["quantity"])
    stock = {p["prod_id"]: p["stock"] for p in products}
    sales = {p["prod_id"]: p["sales"] for p in products}
    cust = {c["customerid"]: [c["loyalty"], Decimal(str(c["balance"]))] for c in customers}
    alerts, rejected = [], []
    for c in changes:
        if c["source"] != "orders":
            continue
        img = c["after"] if c["after"] is not None else c["before"]
        oid, new_status = img["orderid"], (c["after"] or {}).get("status")
        paying = new_status == "Paid"
        if oid not in by_id:
            if paying:
                rejected.append((c["seq"], oid, "missing order"))
            continue
        if paying and totals[oid] is None:
            rejected.append((c["seq"], oid, "null total"))
            continue
        status[oid] = new_status
        if not paying:
            continue
        date[oid] = c["ts"].date()
        hit = set()
        for (pid, _), q in merged[oid].items():
            if sales.get(pid) is not None:
                sales[pid] += q
            if stock.get(pid) is not None:
                stock[pid] -= q
                hit.add(pid)
        for pid in hit:
            if stock[pid] == 0:
                alerts.append((c["seq"], pid))
        cid = by_id[oid]["customerid"]
        if cid in cust:
            t = Decimal(str(totals[oid]))
            cust[cid][0] += int((t * Decimal("0.05")).to_integral_value(rounding=ROUND_FLOOR))
            cust[cid][1] = rnd(cust[cid][1] - t, 3)
    return status, date, stock, sales, cust, sorted(alerts), sorted(rejected)


def promos(customers, orders, lines, changes):
    carts = {o["orderid"]: o["customerid"] for o in orders if o["status"] is None}
    by_customer = defaultdict(list)
    for c in changes:
        if c["source"] == "customers" and c["after"] is not None:
            by_customer[c["after"]["customerid"]].append(c["after"].get("promo"))
    new_lines = []
    for r in lines:
        price = r["price"]
        cid = carts.get(r["orderid"])
        if cid is not None and by_customer.get(cid):
            for p in by_customer[cid]:
                if price is None or p is None:
                    price = None
                else:
                    price = rnd(Decimal(str(price)) * (1 - Decimal(str(p)) / 100), 2)
        new_lines.append((r["orderid"], r["prod_id"], price, r["quantity"]))
    totals = {}
    sums = defaultdict(list)
    for oid, _, price, q in new_lines:
        sums[oid].append((price, q))
    for o in orders:
        oid = o["orderid"]
        if o["status"] is None and by_customer.get(o["customerid"]) and sums.get(oid):
            vals = [Decimal(str(p)) * q for p, q in sums[oid] if p is not None]
            if not vals:
                totals[oid] = (None, None)
            else:
                s = sum(vals)
                tot = None if o["tax"] is None else rnd(s * (1 + Decimal(str(o["tax"])) / 100), 2)
                totals[oid] = (rnd(s, 2), tot)
        else:
            totals[oid] = (o["netamount"], o["totalamount"])
    return new_lines, totals


def replay_users(requests, start=None, methods=None):
    """Sequential user store: (outcomes by seq, final docs by username)."""
    seen, users, outcomes = set(), {k: dict(v) for k, v in (start or {}).items()}, {}
    for r in sorted(requests, key=lambda x: x["seq"]):
        if r["seq"] in seen:
            continue
        seen.add(r["seq"])
        name, method, body = r["username"], r["method"], r["body"]
        if methods is not None and method not in methods:
            continue
        obj = None
        if body is not None:
            try:
                obj = json.loads(body)
            except ValueError:
                obj = None
        is_obj = isinstance(obj, dict)
        ok = False
        if method == "PUT":
            ok = is_obj and name not in users
            if ok:
                users[name] = dict(obj, username=name)
        elif method == "PATCH":
            ok = is_obj and name in users
            if ok:
                users[name].update(obj)
        elif method == "DELETE":
            ok = name in users
            users.pop(name, None)
        elif method == "GET":
            ok = name in users
        outcomes[r["seq"]] = "OK" if ok else "KO"
    return outcomes, users


def replay_shop(t, changes):
    """All valid changes in seq order, each on what the earlier ones left: orders, lines and the rest by key."""
    orders = {o["orderid"]: dict(o, charged=Decimal(0)) for o in t["shoporders"]}
    totals = filled_totals(t["shoporders"], t["orderdetail"])
    lines = defaultdict(list)
    for r in t["orderdetail"]:
        price = None if r["price"] is None else Decimal(str(r["price"]))
        lines[r["orderid"]].append([r["prod_id"], price, r["quantity"]])
    for oid, o in orders.items():
        if o["netamount"] is None:
            priced = [p * q for _, p, q in lines[oid] if p is not None]
            o["netamount"] = sum(priced) if priced else None
        o["totalamount"] = totals[oid]
    products = {p["prod_id"]: [p["stock"], p["sales"]] for p in t["products"]}
    customers = {c["customerid"]: [c["loyalty"], Decimal(str(c["balance"])), c["promo"]] for c in t["customers"]}
    alerts, rejected = [], []

    def amounts(oid, empty):
        o = orders[oid]
        priced = [p * q for _, p, q in lines[oid] if p is not None]
        s = sum(priced) if priced else empty
        o["netamount"] = None if s is None else rnd(Decimal(s), 2)
        o["totalamount"] = None if s is None or o["tax"] is None else rnd(s * (1 + Decimal(str(o["tax"])) / 100), 2)

    for c in changes:
        before, after = c["before"], c["after"]
        if c["source"] == "orderdetail":
            if c["op"] in "ud":
                lines[before["orderid"]] = [r for r in lines[before["orderid"]] if r[0] != before["prod_id"]]
            if c["op"] in "cu":
                price = None if after.get("price") is None else rnd(Decimal(after["price"]), 6)
                lines[after["orderid"]] = [r for r in lines[after["orderid"]] if r[0] != after["prod_id"]] + [
                    [after["prod_id"], price, after["quantity"]]]
            for oid in {i["orderid"] for i in (before, after) if i is not None} & orders.keys():
                amounts(oid, 0)
        elif c["source"] == "customers" and after is not None:
            cid, promo = after["customerid"], after.get("promo")
            if cid in customers:
                customers[cid][2] = promo
            for oid, o in orders.items():
                if o["customerid"] == cid and o["status"] is None and lines[oid]:
                    for r in lines[oid]:
                        r[1] = None if r[1] is None or promo is None else rnd(r[1] * (1 - Decimal(promo) / 100), 2)
                    amounts(oid, None)
        elif c["source"] == "orders":
            oid, status = (after or before)["orderid"], (after or {}).get("status")
            if status == "Paid" and (oid not in orders or orders[oid]["totalamount"] is None):
                rejected.append((c["seq"], oid, "null total" if oid in orders else "missing order"))
            elif oid in orders:
                o = orders[oid]
                o["status"] = status
                if status == "Paid":
                    o["orderdate"] = c["ts"].date()
                    o["charged"] += Decimal(str(o["totalamount"]))
                    for pid, _, q in lines[oid]:
                        if pid in products:
                            stock, sales = products[pid]
                            products[pid] = [None if stock is None else stock - q, None if sales is None else sales + q]
                    alerts += [(c["seq"], pid) for pid in {r[0] for r in lines[oid]} if products.get(pid, [1])[0] == 0]
                    if o["customerid"] in customers:
                        cust, total = customers[o["customerid"]], Decimal(str(o["totalamount"]))
                        cust[0] += int((total * Decimal("0.05")).to_integral_value(rounding=ROUND_FLOOR))
                        cust[1] = rnd(cust[1] - total, 3)
    return orders, lines, products, customers, sorted(alerts), sorted(rejected)


def sessions(visits, gap):
    """(email, first, last, n) of each run of visits less than ``gap`` apart."""
    times = defaultdict(list)
    for seq, email, ts in sorted({(v["seq"], v["email"], v["ts"]) for v in visits if v["email"] is not None}):
        times[email].append(ts)
    found = []
    for email, seen in times.items():
        for ts in sorted(seen):
            if found and found[-1][0] == email and ts - found[-1][2] < gap:
                found[-1] = (email, found[-1][1], ts, found[-1][3] + 1)
            else:
                found.append((email, ts, ts, 1))
    return found


def abandoned_carts(orders, changes, wait):
    """Alerts (orderid, customerid, last change, alert time), reading every order's changes in time order."""
    changes = sorted((c for c in changes if c["source"] in ("orders", "orderdetail")), key=lambda c: (c["ts"], c["seq"]))
    named = defaultdict(list)
    for c in changes:
        for oid in {i["orderid"] for i in (c["before"], c["after"]) if i is not None}:
            named[oid].append(c)
    found = []
    for o in orders:
        status, seen = o["status"], named[o["orderid"]]
        for c, later in zip(seen, [*seen[1:], None]):
            if c["source"] == "orders":
                status = "deleted" if c["op"] == "d" else c["after"].get("status")
            elif c["op"] in "cu" and c["after"]["orderid"] == o["orderid"] and status is None:
                due = c["ts"] + wait
                if (later is None or later["ts"] > due) and changes[-1]["ts"] > due:
                    found.append((o["orderid"], o["customerid"], c["ts"], due))
    return found


def promotion_sales(orders, totals, changes):
    """Per promotion: seq, customer, promo, seq of the next one, payments and their sum."""
    customer = {o["orderid"]: o["customerid"] for o in orders}
    current, found = {}, []
    for c in changes:
        if c["source"] == "customers" and c["op"] in "cu":
            cid = c["after"]["customerid"]
            if cid in current:
                current[cid][3] = c["seq"]
            current[cid] = [c["seq"], cid, c["after"].get("promo"), None, 0, Decimal(0)]
            found.append(current[cid])
        elif c["source"] == "orders" and (c["after"] or {}).get("status") == "Paid":
            oid = c["after"]["orderid"]
            if totals.get(oid) is not None and customer[oid] in current:
                current[customer[oid]][4] += 1
                current[customer[oid]][5] += Decimal(str(totals[oid]))
    return found
