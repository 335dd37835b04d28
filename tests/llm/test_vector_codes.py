"""Vector codes against a plain version that follows every vector and entry in Python integers."""

import math
from collections import defaultdict

import numpy as np
import pytest

from reelshop.llm import vector_codes

SCHEMA = "vec_id bigint, embedding array<float>, label int, code string, length int"


def plain(rows, parts, entries, rounds, scale):
    """Codes by id and the codebooks, one distance at a time."""
    kept = sorted((i, [math.floor(float(x) * scale) for x in v]) for i, v, *_ in rows
                  if v and all(x is not None and math.isfinite(x) for x in v))
    width = len(kept[0][1]) // parts
    cut = [[v[p * width:(p + 1) * width] for p in range(parts)] for _, v in kept]
    books = [[cut[e][p] for e in range(min(entries, len(kept)))] for p in range(parts)]

    def nearest(p, x):
        return min((sum((a - b) ** 2 for a, b in zip(x, entry)), e) for e, entry in enumerate(books[p]))

    for _ in range(rounds):
        members = defaultdict(list)
        for v in cut:
            for p in range(parts):
                members[p, nearest(p, v[p])[1]].append(v[p])
        for (p, e), found in members.items():
            books[p][e] = [sum(column) // len(found) for column in zip(*found)]
    best = {i: [nearest(p, v[p]) for p in range(parts)] for (i, _), v in zip(kept, cut)}
    return {i: ("".join(f"{e:02x}" for _, e in b), sum(d for d, _ in b)) for i, b in best.items()}, books


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(3)
    vectors = [(i, [float(x) for x in rng.normal(0, 0.3, 12).astype(np.float32)], int(i % 3) or None, "x", 1)
               for i in range(300)]
    odd = [None, [], [None] * 12, [math.nan] * 12, [math.inf] + [0.0] * 11]
    return vectors + [(-i, v, 1, None, None) for i, v in enumerate(odd, 1)] + [(400, vectors[7][1], 2, "x", 1)]


def test_codes_equal_the_plain_version(spark, rows):
    codes, books = vector_codes.compress(spark.createDataFrame(rows, SCHEMA).repartition(5), 4, 5, 3, 256)
    got = vector_codes.with_label_errors(codes).collect()
    want, want_books = plain(rows, 4, 5, 3, 256)
    assert {r.vec_id: (r.code, r.error) for r in got} == want and len(got) == len(want)
    assert [b.tolist() for b in books] == want_books
    totals = defaultdict(int)
    for r in got:
        totals[r.label] += r.error
    assert all(r.label_error == totals[r.label] for r in got)


def test_restored_vectors_are_as_far_off_as_stated(spark, rows):
    codes, books = vector_codes.compress(spark.createDataFrame(rows, SCHEMA), 4, 16, 4, 4096)
    errors = {r.vec_id: r.error for r in codes.collect()}
    given = {i: v for i, v, *_ in rows}
    for r in vector_codes.restore(codes, books).collect():
        off = np.floor(np.array(given[r.vec_id]) * 4096) - np.array(r.embedding) * 4096
        assert (off ** 2).sum() == errors[r.vec_id]


def test_few_and_odd_vectors(spark, rows):
    table = spark.createDataFrame(rows, SCHEMA)
    assert vector_codes.compress(table.where("vec_id < 0"))[0].count() == 0
    codes, books = vector_codes.compress(table.where("vec_id IN (3, 4, -2)"), 5)
    assert {r.vec_id: (r.code, r.error) for r in codes.collect()} == {3: ("00" * 5, 0), 4: ("01" * 5, 0)}
    assert [b.shape for b in books] == [(2, 2), (2, 3), (2, 2), (2, 3), (2, 2)]
    same = spark.createDataFrame([(None, [0.5] * 8, None, None, None)] * 20 + [(1, [0.5] * 3, 1, None, None)], SCHEMA)
    found = vector_codes.with_label_errors(vector_codes.compress(same)[0]).collect()
    assert [(r.vec_id, r.code, r.label_error) for r in found] == [(None, "00" * 8, 0)] * 20
