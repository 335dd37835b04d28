import json
from collections import defaultdict

import pytest

from reelshop.operators import documents as D
from reelshop.operators import graph as G
from reelshop.plans import catalogue, people
from tests import models
from tests.conftest import sf_dir


def _newest(doc):
    return (doc["year"] is None, -(doc["year"] or 0), doc["movieid"])


def brute_most_related(docs, k=10):
    out = []
    for a in docs:
        ga = set(a["genres"])
        if not ga:
            continue
        cands = sorted((b for b in docs if b["movieid"] != a["movieid"] and ga <= set(b["genres"])), key=_newest)
        out += [(a["movieid"], i + 1, b["movieid"]) for i, b in enumerate(cands[:k])]
    return sorted(out)


def brute_related(docs, k=10):
    out = []
    for a in docs:
        ga = set(a["genres"])
        g = len(ga)
        cands = []
        for b in docs:
            n = len(ga & set(b["genres"]))
            if b["movieid"] != a["movieid"] and 0.5 * g <= n < g and g > 1:
                cands.append((-n, _newest(b), b))
        chosen = sorted(sorted(cands, key=lambda x: (x[0], x[1]))[:k], key=lambda x: x[1])
        out += [(a["movieid"], i + 1, c[2]["movieid"]) for i, c in enumerate(chosen)]
    return sorted(out)


@pytest.fixture(scope="module")
def docs(spark):
    rows = catalogue.movie_documents(spark, sf_dir(), "USA").collect()
    return spark, [r.asDict() for r in rows]


def test_most_related_matches_all_pairs(docs):
    spark, rows = docs
    df = spark.createDataFrame(rows, "movieid bigint, title string, year int, genres array<string>, "
                                     "directors array<string>, actors array<string>")
    got = sorted((r.movieid, r.pos, r.related_movieid) for r in D.most_related_movies(df).collect())
    assert got == brute_most_related(rows)
    got = sorted((r.movieid, r.pos, r.related_movieid) for r in D.related_movies(df).collect())
    assert got == brute_related(rows)


def test_related_edge_cases(spark):
    docs = spark.createDataFrame(
        [(1, "A", 2000, ["Drama"]), (2, "B", 1990, ["Drama", "War"]), (3, "C", 1995, [])],
        "movieid bigint, title string, year int, genres array<string>")
    got = sorted((r.movieid, r.related_movieid) for r in D.most_related_movies(docs).collect())
    assert got == [(1, 2)]
    four = ["Action", "Crime", "Drama", "War"]
    rows = [(100, "A", 2000, four)] + [(i, f"old{i}", 1950 + i, four[:3]) for i in range(1, 11)]
    rows.append((50, "new", 2020, four[:2]))
    got = sorted(r.related_movieid for r in D.related_movies(
        spark.createDataFrame(rows, "movieid bigint, title string, year int, genres array<string>"))
        .where("movieid = 100").collect())
    assert got == list(range(1, 11))


def _graph(spark):
    v = catalogue.graph_vertices(spark, sf_dir())
    e = catalogue.graph_edges(spark, sf_dir())
    return v, e, [r.asDict() for r in v.collect()], [r.asDict() for r in e.collect()]


def brute_paths(vertices, edges, sources, targets):
    adj = defaultdict(set)
    for e in edges:
        adj[e["src"]].add(e["dst"])
        adj[e["dst"]].add(e["src"])
    out = {}
    for s in sources:
        best = {s: [s]}
        frontier = [s]
        while frontier:
            nxt = {}
            for v in frontier:
                for w in adj[v]:
                    if w not in best:
                        cand = best[v] + [w]
                        if w not in nxt or cand < nxt[w]:
                            nxt[w] = cand
            best.update(nxt)
            frontier = list(nxt)
        for t in targets:
            if t in best:
                out[(s, t)] = best[t]
    return out


def test_graph_queries_match_brute_force(spark):
    v, e, vrows, erows = _graph(spark)
    names = {r["id"]: r["name"] for r in vrows}
    by_movie = defaultdict(set)
    for r in erows:
        by_movie[r["dst"]].add(r["src"])
    pairs = defaultdict(int)
    for people_ in by_movie.values():
        for a in people_:
            for b in people_:
                if a != b:
                    pairs[(a, b)] += 1
    got = {(r.person1, r.person2): r.occurrences for r in G.collaboration_pairs(v, e).collect()}
    assert got == dict(pairs)
    director = min(r["id"] for r in vrows if r["label"] == "Director")
    actor = max(r["id"] for r in vrows if r["label"] == "Actor")
    srcs = [r["id"] for r in vrows if r["label"] == "Director" and r["name"] == names[director]]
    tgts = [r["id"] for r in vrows if r["label"] == "Actor" and r["name"] == names[actor]]
    expected = brute_paths(vrows, erows, srcs, tgts)
    got = {(r.src, r.dst): list(r.path) for r in G.shortest_path(v, e, names[director], names[actor]).collect()}
    assert got == expected


def test_shortest_path_and_costars_on_small_graph(spark):
    vertices = spark.createDataFrame(
        [("d:1", "Director", "D1"), ("m:1", "Movie", "M1"), ("m:2", "Movie", "M2"), ("m:3", "Movie", "M3"),
         ("m:4", "Movie", "M4"), ("a:1", "Actor", "A1"), ("a:2", "Actor", "A2"), ("a:3", "Actor", "A3"),
         ("a:9", "Actor", "X"), ("a:5", "Actor", "B"), ("a:6", "Actor", "C"), ("a:7", "Actor", "D")],
        "id string, label string, name string")
    edges = spark.createDataFrame(
        [("d:1", "m:1", "DIRECTED"), ("a:1", "m:1", "ACTED_IN"), ("a:1", "m:2", "ACTED_IN"),
         ("a:2", "m:2", "ACTED_IN"), ("a:9", "m:3", "ACTED_IN"), ("a:1", "m:3", "ACTED_IN"),
         ("a:5", "m:2", "ACTED_IN"), ("a:6", "m:4", "ACTED_IN"), ("a:7", "m:4", "ACTED_IN")],
        "src string, dst string, rel string")
    got = {r.dst: r.hops for r in G.shortest_path(vertices, edges, "D1", "A2").collect()}
    assert got == {"a:2": 4}
    assert G.shortest_path(vertices, edges, "D1", "A3").count() == 0
    costars = [r.actor for r in G.actors_with_costar(vertices, edges, "X").collect()]
    assert costars == ["A1", "A2", "B", "C", "D"]
    coco = [r.actor for r in G.co_co_actors(vertices, edges, "X").collect()]
    assert coco == ["A2", "B"]


def test_user_request_subsets_match_model(spark, out_dir):
    d = sf_dir("sf0.001")
    reqs = models.rows(f"{d}/userrequests.parquet")
    put_out, created = models.replay_users(reqs, methods={"PUT"})
    got = {r.seq: r.outcome for r in people.create_users(spark, d, out_dir + "/c").collect()}
    assert got == put_out
    patch_out, patched = models.replay_users(reqs, start=created, methods={"PATCH"})
    got = {r.seq: r.outcome for r in people.patch_users(spark, d, out_dir + "/p").collect()}
    assert got == patch_out
    stored = {r.username: json.loads(r.doc) for r in spark.read.parquet(out_dir + "/p/users").collect()}
    assert stored == patched
    del_out, kept = models.replay_users(reqs, start=created, methods={"DELETE"})
    got = {r.seq: r.outcome for r in people.delete_users(spark, d, out_dir + "/d").collect()}
    assert got == del_out
    assert {r.username for r in spark.read.parquet(out_dir + "/d/users").collect()} == set(kept)
