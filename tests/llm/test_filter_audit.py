"""The filter audit against filters that are applied one after the other."""

from itertools import permutations

import numpy as np

from reelshop.llm import filter_audit

#: Texts made up for the tests: each fails other filters.
WORDS = [f"w{i}" for i in range(130)]


def made_up(rng):
    text = " ".join(rng.permutation(WORDS)[:int(rng.integers(90, 130))])
    if rng.random() < 0.3:
        text = " ".join(text.split()[:60] * 2)
    if rng.random() < 0.3:
        text = text.upper()
    return text + ("#" if rng.random() < 0.3 else "")


def one_at_a_time(docs, labels, order):
    """Counts per part and step, filtering row by row."""
    first = {}
    for i, text, *_ in docs:
        first[text or ""] = min(i, first.get(text or "", i))

    def fails(i, text, letter):
        text = text or ""
        words = [w for w in text.replace("\t", " ").replace("\n", " ").split(" ") if w]
        return {"A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words),
                "C": 100 * sum("A" <= c <= "Z" for c in text) > 10 * len(text),
                "D": any(c in "#$%&*|" for c in text), "E": first[text] < i}[letter]

    for part in {lang or "" for _, _, lang, _ in docs}:
        left = here = [(i, t) for i, t, lang, _ in docs if (lang or "") == part]
        for step, letter in enumerate(order, 1):
            gone = [d for d in left if fails(*d, letter)]
            failing = [d for d in here if fails(*d, letter)]
            left = [d for d in left if d not in gone]
            yield (part, order, step, len(left), len(gone), len(failing) - len(gone),
                   sum(not any(fails(*d, x) for x in order if x != letter) for d in failing),
                   sum(labels.get(i, (0, 0))[0] == 1 for i, _ in gone),
                   sum(labels.get(i, (0, 0))[1] == 1 for i, _ in gone))


def test_every_order_equals_filtering_row_by_row(spark):
    rng = np.random.default_rng(8)
    texts = [made_up(rng) for _ in range(50)] + [None, "", "", " \n\t ", "Ünï çødé"]
    texts += texts[:12]
    docs = [(int(i), t, [None, "en", "de", ""][i % 4], "x") for i, t in zip(rng.permutation(len(texts)), texts)]
    labels = {i: (i % 2, None if i % 5 else 1) for i in range(0, 60, 3)}
    counts = filter_audit.failure_counts(
        spark.createDataFrame(docs, "doc_id bigint, text string, lang string, part string").repartition(4),
        spark.createDataFrame([(i, *m) for i, m in labels.items()], "doc_id bigint, quality int, toxic int"))
    got = [tuple(r) for r in filter_audit.interactions(counts).collect()]
    want = [row for order in permutations("ABCDE") for row in one_at_a_time(docs, labels, "".join(order))]
    assert sorted(r[:-1] for r in got) == sorted(want)
    shapley = {}
    for part, order, step, _, removed, *_ in want:
        shapley[part, order[step - 1]] = shapley.get((part, order[step - 1]), 0) + removed
    assert all(r[-1] == shapley[r[0], r[1][r[2] - 1]] for r in got)


def test_repeated_rows_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a", "en"), (1, "a", "en"), (None, "a", "en"), (2, "b", None)],
                                 "doc_id int, text string, lang string")
    labels = spark.createDataFrame([(1, 1, 0), (1, 0, 1)], "doc_id int, quality int, toxic int")
    counts = {(r.part, r.failed): (r.docs, r.good, r.toxic) for r in filter_audit.failure_counts(docs, labels).collect()
              if r.docs}
    assert counts == {("en", 1): (1, 1, 1), ("en", 17): (2, 1, 1), ("", 1): (1, 0, 0)}
    none = filter_audit.interactions(filter_audit.failure_counts(docs.where("false"), labels))
    assert none.count() == 0 and none.columns[:3] == ["part", "filter_order", "step"]
