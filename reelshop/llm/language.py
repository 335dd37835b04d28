"""Language identification in two steps: the family first, then the language within it.

Both steps use linear support vector machines over hashed letter trigrams, one for each pair
of classes; the class that wins most of its duels is chosen. Telling apart close relatives
is left to machines that saw nothing else.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from reelshop.llm.rows import text_parts

#: Families of common languages by ISO 639-1 code; any other language is its own family.
FAMILIES = {
    "germanic": ("af", "da", "de", "en", "is", "nb", "nl", "nn", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("be", "bg", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "uralic": ("et", "fi", "hu"),
    "turkic": ("az", "kk", "tr", "uz"),
    "indo-aryan": ("bn", "gu", "hi", "mr", "ne", "pa", "ur"),
    "semitic": ("ar", "he", "mt"),
}
WIDTH = 2048
EPOCHS = 12
PENALTY = 1e-4
_letter = regex.compile(r"\p{L}")


def family_of(lang: str) -> str:
    return next((f for f, langs in FAMILIES.items() if lang in langs), lang)


def trigrams(text: str | None) -> np.ndarray | None:
    """Weights of the text's hashed byte trigrams, of length one; None without a letter."""
    if not text or not _letter.search(text):
        return None
    raw = np.frombuffer(f"  {text.lower()} ".encode("utf-8", "surrogatepass"), np.uint8).astype(np.uint32)
    counts = np.zeros(WIDTH)
    for at in range(0, len(raw) - 2, 1 << 18):
        part = raw[at:at + (1 << 18) + 2]
        mixed = (part[:-2] * 65_599 + part[1:-1]) * 65_599 + part[2:]
        counts += np.bincount((mixed * np.uint32(2_654_435_769)) >> np.uint32(21), minlength=WIDTH)
    weights = np.sqrt(counts)
    return (weights / np.linalg.norm(weights)).astype(np.float32)


def _machine(rows: np.ndarray, side: np.ndarray) -> np.ndarray:
    """A linear support vector machine: weights and offset that tell side 1 from side -1."""
    rng = np.random.default_rng(5)
    rows = np.concatenate([rows, np.ones((len(rows), 1), np.float32)], axis=1)
    weights, mean, step = np.zeros(rows.shape[1]), np.zeros(rows.shape[1]), 0
    for epoch in range(EPOCHS):
        order = rng.permutation(len(rows))
        for at in range(0, len(order), 32):
            step += 1
            part = order[at:at + 32]
            wrong = side[part] * (rows[part] @ weights) < 1
            rate = 1 / (PENALTY * (step + 1000))
            weights *= 1 - rate * PENALTY
            weights += rate * 0.02 * (side[part][wrong] @ rows[part][wrong]) / len(part)
            if epoch >= EPOCHS // 2:
                mean += weights
    return mean


@dataclass
class Duels:
    """A machine for each pair of classes."""

    classes: list[str]
    pairs: list[tuple[int, int]]
    weights: np.ndarray

    @classmethod
    def learn(cls, rows: np.ndarray, names: np.ndarray) -> Duels:
        classes = sorted(set(names))
        pairs, weights = list(combinations(range(len(classes)), 2)), []
        for a, b in pairs:
            chosen = np.isin(names, [classes[a], classes[b]])
            found = _machine(rows[chosen], np.where(names[chosen] == classes[a], 1.0, -1.0))
            margins = np.abs(rows[chosen] @ found[:-1] + found[-1])
            weights.append(found * 4 / max(1e-9, np.median(margins)))  # so that a usual margin is 4
        return cls(classes, pairs, np.array(weights).reshape(len(pairs), rows.shape[1] + 1))

    def decide(self, row: np.ndarray) -> tuple[str, float]:
        """The class that wins most duels (by margin among equals), and its weakest duel as 0 to 1."""
        margins = self.weights[:, :-1] @ row + self.weights[:, -1]
        wins, sums, worst = (np.full(len(self.classes), x) for x in (0.0, 0.0, 30.0))
        for (a, b), m in zip(self.pairs, margins):
            for c, own in ((a, m), (b, -m)):
                wins[c] += own > 0
                sums[c] += own
                worst[c] = min(worst[c], own)
        best = max(range(len(self.classes)), key=lambda c: (wins[c], sums[c], -c))
        return self.classes[best], float(1 / (1 + np.exp(-max(-30.0, worst[best]))))


@dataclass
class LanguageModel:
    """Duels between families, and between the languages of each family."""

    families: Duels
    within: dict[str, Duels]

    def predict(self, text: str | None) -> tuple[str, float]:
        row = trigrams(text)
        if row is None or not self.families.classes:
            return "und", 0.0
        family, sure = self.families.decide(row)
        lang, surer = self.within[family].decide(row)
        return lang, sure * surer


def fit(rows: np.ndarray, langs: list[str]) -> LanguageModel:
    """Learn from trigram weights and their languages; without any, every prediction is ``und``."""
    names = np.array(langs, object)
    families = np.array([family_of(lang) for lang in langs], object)
    return LanguageModel(Duels.learn(rows, families), {
        f: Duels.learn(rows[families == f], names[families == f]) for f in sorted(set(families))})


def train(labelled: DataFrame) -> LanguageModel:
    """Fit a model to ``labelled(text, lang)``, a sample small enough for one machine.

    Trigrams are counted in the tasks; ``4 * WIDTH`` bytes per text reach the driver.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_parts(batches):
            found = [(lang, row.tobytes()) for text, lang in zip(batch["text"], batch["lang"].to_pylist())
                     if (row := trigrams(text.as_py())) is not None]
            yield pa.record_batch([pa.array([x for x, _ in found], pa.string()),
                                   pa.array([x for _, x in found], pa.binary())], names=["lang", "row"])

    table = labelled.select("text", "lang").mapInArrow(run, "lang string, row binary").toArrow()
    found = sorted(zip(table["lang"].to_pylist(), table["row"].to_pylist()))
    rows = np.frombuffer(b"".join(r for _, r in found), np.float32).reshape(-1, WIDTH)
    return fit(rows, [lang for lang, _ in found])


def predict_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``(doc_id, lang_pred, score)`` per row of ``docs(doc_id, text)``.

    NULL texts and texts without a letter are ``und`` with score 0; repeated rows are judged
    alike; other columns are ignored; an empty table gives no rows.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_parts(batches):
            found = [shared.value.predict(t.as_py()) for t in batch["text"]]
            yield pa.record_batch([batch["doc_id"], pa.array([x for x, _ in found], pa.string()),
                                   pa.array([x for _, x in found], pa.float64())],
                                  names=["doc_id", "lang_pred", "score"])

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, lang_pred string, score double")
