"""Quality scores from a generalised additive model with pairwise interactions.

The model is a sum of lookup tables: one per feature and one for each of the pairs of
features that explain most of what single features leave. The tables are learned by cyclic
boosting: features take turns, and each turn adds a small tree over one feature's (or one
pair's) bins. Scoring a text is adding up one table entry per feature and pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelshop.llm.rows import text_parts

FEATURES = ("log_words", "word_length", "upper", "digits", "symbols", "punctuation", "marks", "pipes",
            "non_ascii", "distinct_words", "next_repeats", "repeated_lines", "line_words", "byte_entropy")
BINS = 32
PAIRS = 8
ROUNDS = 60
PAIR_ROUNDS = 30
RATE = 0.15
#: Added to the curvature of a leaf, which keeps leaves with few rows small.
SMOOTHING = 2.0


def features(text: str | None) -> list[float]:
    """The text's features; a text without words has zeros."""
    raw = (text or "").encode("utf-8", "surrogatepass")
    words = raw.split()
    if not words:
        return [0.0] * len(FEATURES)
    count = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    n, size = len(words), len(raw)
    visible = max(1, size - int(count[9:14].sum() + count[32]))
    lines = [x for x in raw.split(b"\n") if x]
    used = count[count > 0] / size
    return [np.log(n), visible / n, count[65:91].sum() / visible, count[48:58].sum() / visible,
            sum(count[c] for c in b"#*$%&<>@^~=") / n, sum(count[c] for c in b".,;:?") / n,
            count[33] / n, count[124] / n, count[128:].sum() / visible,
            _distinct(words),
            sum(map(bytes.__eq__, words, words[1:])) / n, 1 - len(set(lines)) / len(lines),
            n / len(lines), float(-(used * np.log2(used)).sum())]


def _distinct(words: list[bytes], window: int = 200) -> float:
    """Share of distinct words, averaged over windows so that long texts compare with short ones."""
    if len(words) <= window:
        return len(set(words)) / len(words)
    starts = [*range(0, len(words) - window, window), len(words) - window]  # the last window ends with the text
    shares = [len(set(words[i:i + window])) / window for i in starts]
    return sum(shares) / len(shares)


def _tree(gradient: np.ndarray, curvature: np.ndarray, leaves: int = 3) -> np.ndarray:
    """Steps per bin from a tree with few leaves, given each bin's sums."""
    bounds = [0, len(gradient)]
    g, h = (np.concatenate([[0.0], np.cumsum(x)]) for x in (gradient, curvature))

    def worth(a, b):
        return (g[b] - g[a]) ** 2 / (h[b] - h[a] + SMOOTHING)

    while len(bounds) <= leaves:
        cuts = [(worth(a, c) + worth(c, b) - worth(a, b), c)
                for a, b in zip(bounds, bounds[1:]) for c in range(a + 1, b)]
        gain, cut = max(cuts, default=(0, 0))
        if gain <= 1e-9:
            break
        bounds = sorted([*bounds, cut])
    step = np.zeros(len(gradient))
    for a, b in zip(bounds, bounds[1:]):
        step[a:b] = (g[b] - g[a]) / (h[b] - h[a] + SMOOTHING)
    return step


def _quadrants(gradient: np.ndarray, curvature: np.ndarray) -> tuple[float, np.ndarray]:
    """The best tree that cuts both features of a pair once: its gain and steps per cell."""
    g, h = (np.pad(x.cumsum(0).cumsum(1), ((1, 0), (1, 0))) for x in (gradient, curvature))

    def parts(x):
        low, left, top, every = x[1:-1, 1:-1], x[1:-1, -1:], x[-1:, 1:-1], x[-1, -1]
        return low, left - low, top - low, every - left - top + low

    steps = [a / (b + SMOOTHING) for a, b in zip(parts(g), parts(h))]
    gain = sum(a * s for a, s in zip(parts(g), steps))
    i, j = np.unravel_index(np.argmax(gain), gain.shape)
    step = np.empty(gradient.shape)
    step[:i + 1, :j + 1], step[:i + 1, j + 1:], step[i + 1:, :j + 1], step[i + 1:, j + 1:] = (
        s[i, j] for s in steps)
    return float(gain[i, j]), step


@dataclass
class Gam:
    """Bin edges and lookup tables of a fitted model."""

    edges: np.ndarray
    base: float
    single: np.ndarray
    pairs: list[tuple[int, int]]
    double: np.ndarray

    def bins(self, values: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, v, side="right") for e, v in zip(self.edges, values.T)], axis=1)

    def margins(self, bins: np.ndarray) -> np.ndarray:
        total = self.base + self.single[np.arange(bins.shape[1]), bins].sum(axis=1)
        for table, (a, b) in zip(self.double, self.pairs):
            total += table[bins[:, a], bins[:, b]]
        return total

    def score(self, values: np.ndarray) -> np.ndarray:
        """The probability that a text is good, per row of feature values."""
        return 1 / (1 + np.exp(-np.clip(self.margins(self.bins(values)), -30, 30)))


def fit(values: np.ndarray, good: np.ndarray) -> Gam:
    """Fit the model to feature rows and their 0/1 labels; without rows every score is 0.5."""
    n, width = values.shape
    if not n:
        return Gam(np.zeros((width, BINS - 1)), 0.0, np.zeros((width, BINS)), [], np.zeros((0, BINS, BINS)))
    edges = np.quantile(values, np.arange(1, BINS) / BINS, axis=0).T
    share = (good.sum() + 1) / (n + 2)
    model = Gam(edges, float(np.log(share / (1 - share))), np.zeros((width, BINS)), [],
                np.zeros((0, BINS, BINS)))
    bins = model.bins(values)
    margin = model.margins(bins)

    def slopes():
        p = 1 / (1 + np.exp(-margin))
        return good - p, p * (1 - p)

    for _ in range(ROUNDS):
        for f in range(width):
            step = RATE * _tree(*(np.bincount(bins[:, f], s, BINS) for s in slopes()))
            model.single[f] += step
            margin += step[bins[:, f]]

    def cells(pair):
        return bins[:, pair[0]] * BINS + bins[:, pair[1]]

    def best(pair):
        return _quadrants(*(np.bincount(cells(pair), s, BINS * BINS).reshape(BINS, BINS) for s in slopes()))

    model.pairs = sorted(combinations(range(width), 2), key=lambda p: -best(p)[0])[:PAIRS]
    model.double = np.zeros((len(model.pairs), BINS, BINS))
    for _ in range(PAIR_ROUNDS):
        for table, pair in zip(model.double, model.pairs):
            step = RATE * best(pair)[1]
            table += step
            margin += step.ravel()[cells(pair)]
    return model


def _feature_rows(docs: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_parts(batches):
            rows = [features(t.as_py()) for t in batch["text"]]
            yield pa.record_batch([batch["label"], pa.array(rows, pa.list_(pa.float64()))],
                                  names=["label", "values"])
    return docs.select("label", "text").mapInArrow(run, "label int, values array<double>")


def train(labelled: DataFrame) -> Gam:
    """Fit the model to ``labelled(text, label)``, a sample small enough for one machine."""
    rows = _feature_rows(labelled.select("text", F.col("label").cast("int").alias("label"))).toArrow()
    values = rows["values"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
    good = rows["label"].to_numpy().astype(float)
    order = np.lexsort([*values.reshape(-1, len(FEATURES)).T, good])  # tasks may end in any order
    return fit(values.reshape(-1, len(FEATURES))[order], good[order])


def score_texts(docs: DataFrame, model: Gam, good_from: float = 0.7) -> DataFrame:
    """``(doc_id, score, predicted)`` per row of ``docs(doc_id, text)``.

    NULL and empty texts are scored by their zeros; repeated rows score alike; other columns
    are ignored; an empty table gives no rows.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_parts(batches):
            values = np.array([features(t.as_py()) for t in batch["text"]]).reshape(-1, len(FEATURES))
            yield pa.record_batch([batch["doc_id"], pa.array(shared.value.score(values))],
                                  names=["doc_id", "score"])

    return (docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, score double")
            .withColumn("predicted", (F.col("score") >= good_from).cast("int")))
