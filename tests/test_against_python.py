"""Jobs compared with plain-Python versions over the shop tables at sf0.01."""

import hashlib
import json
import re
from collections import defaultdict
from decimal import Decimal

import pytest

from reelshop.plans import catalogue, migration, people, reports
from tests import models
from tests.conftest import sf_dir

D = sf_dir("sf0.01")


@pytest.fixture(scope="module")
def t():
    names = ("movies", "moviegenres", "moviecountries", "credits", "customers", "visits",
             "userrequests", "orderdetail", "shoporders", "products")
    return {n: models.rows(f"{D}/{n}.parquet") for n in names}


def _year(text):
    return int(text) if text is not None and re.fullmatch(r"[0-9]{4}", text) else None


def py_docs(t, country):
    ids = {r["movieid"] for r in t["moviecountries"] if r["country"] == country}
    genres, dirs, acts = defaultdict(set), defaultdict(set), defaultdict(set)
    for r in t["moviegenres"]:
        genres[r["movieid"]].add(r["genre"])
    people = {"director": dirs, "actor": acts}
    for r in t["credits"]:
        if r["personname"] is not None and r["role"] in people:
            people[r["role"]][r["movieid"]].add(r["personname"])
    return {m["movieid"]: (m["movietitle"], _year(m["year"]), sorted(genres[m["movieid"]]),
                           sorted(dirs[m["movieid"]]), sorted(acts[m["movieid"]]))
            for m in t["movies"] if m["movieid"] in ids}


@pytest.mark.parametrize("country", ["France", "USA"])
def test_documents_and_searches(spark, t, country):
    expected = py_docs(t, country)
    got = {r.movieid: (r.title, r.year, list(r.genres), list(r.directors), list(r.actors))
           for r in catalogue.movie_documents(spark, D, country).collect()}
    assert got == expected
    by_years = {m for m, d in expected.items() if "Drama" in d[2] and d[1] is not None and 1990 <= d[1] <= 2010}
    got = {r.movieid for r in catalogue.find_by_genre_years(spark, D, ["Drama"], 1990, 2010, country).collect()}
    assert got == by_years
    by_title = {m for m, d in expected.items() if "Drama" in d[2] and d[1] == 2005 and re.search("The", d[0])}
    got = {r.movieid for r in catalogue.find_by_genre_title(spark, D, "Drama", 2005, "The", country).collect()}
    assert got == by_title
    cast = next(d[4][:2] for d in expected.values() if len(d[4]) >= 2)
    assert {r.movieid for r in catalogue.find_by_cast(spark, D, cast, country).collect()} == \
        {m for m, d in expected.items() if set(cast) <= set(d[4])}


def test_graph_tables(spark, t):
    movies = {m["movieid"]: m["movietitle"] for m in t["movies"]}
    names = defaultdict(set)
    for r in t["credits"]:
        if r["movieid"] in movies and r["personname"] is not None and r["role"] in ("actor", "director"):
            names[(r["role"], r["personid"])].add(r["personname"])
    prefix = {"actor": ("a:", "Actor", "ACTED_IN"), "director": ("d:", "Director", "DIRECTED")}
    vertices = {f"m:{k}": ("Movie", v) for k, v in movies.items()}
    vertices.update({f"{prefix[role][0]}{pid}": (prefix[role][1], min(ns)) for (role, pid), ns in names.items()})
    got = {r.id: (r.label, r.name) for r in catalogue.graph_vertices(spark, D).collect()}
    assert got == vertices
    edges = {(f"{prefix[r['role']][0]}{r['personid']}", f"m:{r['movieid']}", prefix[r["role"]][2])
             for r in t["credits"] if r["movieid"] in movies and (r["role"], r["personid"]) in names}
    assert {(r.src, r.dst, r.rel) for r in catalogue.graph_edges(spark, D).collect()} == edges


def test_movie_credits(spark, t):
    top = {r.movieid: r.movietitle for r in reports.top_movies_by_country(spark, D).collect()}
    actors, directors = defaultdict(set), defaultdict(set)
    by_role = {"actor": actors, "director": directors}
    for r in t["credits"]:
        if r["movieid"] in top and r["role"] in by_role:
            by_role[r["role"]][r["movieid"]].add((r["personid"], r["personname"]))
    expected = []
    for m, title in top.items():
        for a in actors[m] or {(None, None)}:
            for d_ in directors[m] or {(None, None)}:
                expected.append((m, title, *a, *d_))
    got = [tuple(r) for r in catalogue.movie_credits(spark, D).collect()]
    def key(row):
        return tuple((v is None, v) for v in row)

    assert sorted(got, key=key) == sorted(expected, key=key)


def _draw(seed, key):
    return int(hashlib.md5(f"{seed}:{key}".encode()).hexdigest()[:8], 16) % 99 + 1


def test_profiles_visits_and_lookups(spark, t):
    best = {}
    for c in t["customers"]:
        if c["country"] == "Spain" and c["email"] is not None:
            if c["email"] not in best or c["customerid"] > best[c["email"]]["customerid"]:
                best[c["email"]] = c
    profiles = {f"customers:{e}": (e, f"{c['firstname']} {c['lastname']}", c["phone"], _draw(0, f"customers:{e}"))
                for e, c in best.items()}
    got = {r.key: (r.email, r.name, r.phone, r.visits) for r in people.customer_profiles(spark, D).collect()}
    assert got == profiles
    seqs = defaultdict(set)
    for v in t["visits"]:
        if v["email"] is not None:
            seqs[v["email"]].add(v["seq"])
    after = {k: (e, n, p, len(seqs.get(e, ())), vis + len(seqs.get(e, ()))) for k, (e, n, p, vis) in profiles.items()}
    for e, s in seqs.items():
        if f"customers:{e}" not in after:
            after[f"customers:{e}"] = (e, None, None, len(s), len(s))
    got = {r.key: (r.email, r.name, r.phone, r.added, r.visits) for r in people.increment_visits(spark, D).collect()}
    assert got == after
    top = min((v for v in after.values() if v[4] > 0), key=lambda v: (-v[4], v[0]))
    assert [(r.email, r.visits) for r in people.most_visits(spark, D).collect()] == [(top[0], top[4])]
    wanted = spark.createDataFrame([("nobody@example.invalid",), (top[0],)], "email string")
    got = {r.email: (r.found, r.visits) for r in people.lookup_profiles(spark, D, wanted).collect()}
    assert got == {"nobody@example.invalid": (False, None), top[0]: (True, top[4])}


def _puts(t):
    seen, out = set(), []
    for r in sorted(t["userrequests"], key=lambda x: x["seq"]):
        if r["seq"] not in seen:
            seen.add(r["seq"])
            if r["method"] == "PUT":
                out.append(r)
    return out


def _parse(body):
    try:
        return True, json.loads(body)
    except (TypeError, ValueError):
        return False, None


def test_object_and_email_upserts(spark, t):
    by_body, by_path, emails = {}, {}, {}
    for r in _puts(t):
        ok, obj = _parse(r["body"])
        if ok and isinstance(obj, dict) and isinstance(obj.get("username"), str):
            by_body[f"users/{obj['username']}"] = obj
        if r["body"] is None:
            by_path[f"user/{r['username']}/data.json"] = {}
        elif ok:
            by_path[f"user/{r['username']}/data.json"] = obj
        if ok and isinstance(obj, dict) and "email" in obj:
            e = obj["email"]
            emails[r["username"]] = e if isinstance(e, str) or e is None else json.dumps(e, separators=(",", ":"))
    assert {r.key: json.loads(r.body) for r in people.upsert_objects_by_body(spark, D).collect()} == by_body
    assert {r.key: json.loads(r.body) for r in people.upsert_objects_by_path(spark, D).collect()} == by_path
    assert {r.username: r.email for r in people.upsert_user_emails(spark, D).collect()} == emails
    gets = {r["username"] for r in t["userrequests"] if r["method"] == "GET"}
    expected = {u: ({"User": u, "Email": emails[u]} if u in emails else {}) for u in gets}
    assert {r.username: json.loads(r.item_json) for r in people.get_user_emails(spark, D).collect()} == expected
    _, users = models.replay_users(t["userrequests"])
    got = {r.username: (r.found, None if r.doc is None else json.loads(r.doc)) for r in people.get_users(spark, D).collect()}
    assert got == {u: (u in users, users.get(u)) for u in gets}


def test_line_repricing_and_consolidation(spark, t):
    years = {o["orderid"]: o["orderdate"].year for o in t["shoporders"]}
    current = {p["prod_id"]: p["price"] for p in t["products"]}
    got = sorted(((r.orderid, r.prod_id, r.quantity), r.price) for r in migration.historical_line_prices(spark, D).collect()
                 if r.price is not None)
    expected = []
    for r in t["orderdetail"]:
        if r["orderid"] in years and r["prod_id"] in current:
            expected.append(((r["orderid"], r["prod_id"], r["quantity"]),
                             Decimal(str(current[r["prod_id"]])) / Decimal("1.02") ** (2024 - years[r["orderid"]])))
        elif r["price"] is not None:
            expected.append(((r["orderid"], r["prod_id"], r["quantity"]), Decimal(str(r["price"]))))
    expected.sort()
    assert len(got) == len(expected)
    assert all(a[0] == b[0] and abs(a[1] - b[1]) <= Decimal("0.000001") for a, b in zip(got, expected))
    merged = defaultdict(int)
    for r in t["orderdetail"]:
        merged[(r["orderid"], r["prod_id"], None if r["price"] is None else Decimal(str(r["price"])))] += r["quantity"]
    got = {(r.orderid, r.prod_id, r.price): r.quantity for r in migration.consolidate_order_lines(spark, D).collect()}
    assert got == dict(merged)


def test_filled_amounts_and_migration_sizes(spark, t, out_dir):
    sums = {}
    for r in t["orderdetail"]:
        if r["price"] is not None:
            sums[r["orderid"]] = sums.get(r["orderid"], Decimal(0)) + Decimal(str(r["price"])) * r["quantity"]
    expected = {}
    for o in t["shoporders"]:
        net = o["netamount"] if o["netamount"] is not None else sums.get(o["orderid"])
        total = o["totalamount"]
        if total is None and net is not None and o["tax"] is not None:
            total = models.rnd(Decimal(str(net)) * (1 + Decimal(str(o["tax"])) / 100), 6)
        expected[o["orderid"]] = (None if net is None else Decimal(str(net)), None if total is None else Decimal(str(total)))
    got = {r.orderid: (r.netamount, r.totalamount) for r in migration.fill_order_amounts(spark, D, out_dir + "/f").collect()}
    assert got == expected
    ratings = models.rows(f"{D}/ratings.parquet")
    pairs = defaultdict(int)
    for r in ratings:
        pairs[(r["user_id"], r["movie_id"])] += 1
    lines = {(r["orderid"], r["prod_id"], r["price"]) for r in t["orderdetail"]}
    per_key = defaultdict(int)
    for o, p, _ in lines:
        per_key[(o, p)] += 1
    sizes = {"movies": len(t["movies"]), "orderdetail": len(lines),
             "genres": len({r["genre"] for r in t["moviegenres"]}),
             "countries": len({r["country"] for r in t["moviecountries"]}),
             "moviegenres": len(t["moviegenres"]), "moviecountries": len(t["moviecountries"]),
             "rating_key_violations": sum(1 for n in pairs.values() if n > 1),
             "line_key_violations": sum(1 for n in per_key.values() if n > 1)}
    got = {r.table_name: r.rows for r in migration.run_shop_migration(spark, D, out_dir + "/m").collect()}
    assert got == sizes
