"""The n-gram join against comparing every pair of documents."""

import numpy as np
import pytest

from reelshop.llm import ngram_join


def brute_force(texts, n=5, least=80):
    sets = []
    for text in texts:
        words = [w for w in "".join(c.lower() if "A" <= c <= "Z" else c for c in (text or ""))
                 .replace("\n", " ").replace("\t", " ").split(" ") if w]
        runs = {tuple(words[i:i + n]) for i in range(len(words) - n + 1)} or ({tuple(words)} if words else set())
        sets.append(runs)
    root = list(range(len(texts)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= least * len(a | b):
                x, y = sorted((find(i), find(j)))
                root[y] = x
    return [(i, len(s), find(i)) for i, s in enumerate(sets)]


def corpus(rng):
    """Made-up texts: near copies at all distances, shared passages, short, empty and very long texts."""
    vocabulary = np.array([f"w{i}" for i in range(5000)])
    texts = []
    for _ in range(12):
        words = rng.choice(vocabulary, int(rng.integers(40, 300)))
        for _ in range(int(rng.integers(2, 25))):
            copy = words.copy()
            edits = rng.integers(0, len(words), int(len(words) * rng.uniform(0, 0.05)))
            copy[edits] = rng.choice(vocabulary, len(edits))
            texts.append(" ".join(copy[int(rng.integers(0, 4)):]))
    shared = " ".join(rng.choice(vocabulary, 60))
    texts += [f"{shared} {' '.join(rng.choice(vocabulary, int(rng.integers(3, 30))))}" for _ in range(60)]
    texts += [None, "", " \n", "one", "One", "a b c", "A  b\tc", "a b c d e", "ü Ü", "Ü ü", " ".join(rng.choice(vocabulary, 30_000))]
    texts += texts[:20]
    return [texts[i] for i in rng.permutation(len(texts))]


@pytest.mark.parametrize("most_pairs", [8, 0])
def test_groups_equal_comparing_all_pairs(spark, most_pairs):
    texts = corpus(np.random.default_rng(6))
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in enumerate(texts)],
                                 "doc_id int, text string, n int, node string").repartition(6)
    got = ngram_join.similar_groups(docs, most_pairs=most_pairs).collect()
    assert sorted(tuple(r) for r in got) == brute_force(texts)


def test_odd_rows_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "a b"), (None, "c"), (2, "a b"), (2, "a b"), (3, "other words"), (3, None)],
                                 "doc_id bigint, text string")
    got = sorted((tuple(r) for r in ngram_join.similar_groups(docs).collect()), key=str)
    assert got == sorted([(None, 1, 2), (None, 1, None), (2, 1, 2), (2, 1, 2), (3, 1, 3), (3, 0, 3)], key=str)
    assert ngram_join.similar_groups(docs.where("false")).count() == 0


def test_large_groups_of_near_copies_do_not_lead_to_all_their_pairs(spark, monkeypatch):
    # Made-up copies of one text; those with more than three changed words are similar to no other.
    rng = np.random.default_rng(1)
    words = np.array([f"w{i}" for i in range(150)])
    texts = []
    for i in range(600):
        copy = words.copy()
        edits = rng.choice(np.arange(2, 145, 6), i % 7, replace=False)
        copy[edits] = [f"x{i}-{e}" for e in edits]
        texts.append(" ".join(copy))
    compared, verify = [], ngram_join._verify

    def counted(docs, nodes, pairs, *options):
        compared.append(pairs.distinct().count())
        return verify(docs, nodes, pairs, *options)

    monkeypatch.setattr(ngram_join, "_verify", counted)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    assert sorted(tuple(r) for r in ngram_join.similar_groups(docs).collect()) == brute_force(texts)
    assert max(compared) <= 4 * len(texts)


def test_a_group_of_near_copies_takes_few_passes(spark, monkeypatch):
    # Made-up copies of one text; every fifth has changes all over, shares members with the others and is similar to none.
    words = np.array([f"w{i}" for i in range(150)])
    texts = []
    for i in range(200):
        copy = words.copy()
        edits = np.arange(2 + i % 3, 145, 20 if i % 5 == 0 else 145)
        copy[edits] = [f"x{i}-{e}" for e in edits]
        texts.append(" ".join(copy))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    passes = []
    for name in ("checkpoint", "count", "first"):
        action = getattr(type(docs), name)
        monkeypatch.setattr(type(docs), name, lambda *given, action=action: passes.append(1) or action(*given))
    assert sorted(tuple(r) for r in ngram_join.similar_groups(docs).collect()) == brute_force(texts)
    assert len(passes) <= 35, len(passes)


def test_passages_that_few_documents_share_do_not_make_them_candidates(spark, monkeypatch):
    # Made-up texts; each half is a passage that stands in three others, too.
    texts = [" ".join([f"p{i // 4}-{w}" for w in range(50)] + [f"t{i}-{w}" for w in range(50)]) for i in range(200)]
    texts += [texts[0] + " more"]
    compared, verify = [], ngram_join._verify

    def counted(docs, nodes, pairs, *options):
        compared.append(pairs.distinct().count())
        return verify(docs, nodes, pairs, *options)

    monkeypatch.setattr(ngram_join, "_verify", counted)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    assert sorted(tuple(r) for r in ngram_join.similar_groups(docs).collect()) == brute_force(texts)
    assert sum(compared) <= 10


@pytest.mark.parametrize("size", [1, 30, 500, 3000])
def test_parities_never_differ_more_than_the_sets(size):
    rng = np.random.default_rng(size)
    one = rng.integers(0, 2 ** 64, size, dtype=np.uint64)
    for kept in (0, size // 2, size - 1, size):
        for added in (0, 1, size, 3 * size):
            other = np.concatenate([one[:kept], rng.integers(0, 2 ** 64, added, dtype=np.uint64)])
            found = ngram_join._differing(ngram_join._parities(one), ngram_join._parities(other))
            assert found <= size - kept + added
            assert found or size - kept + added != 1
