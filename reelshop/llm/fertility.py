"""Quality rules from how well a public tokeniser fits a text.

Natural text of one language needs a steady number of tokens per character. Symbol noise,
shouted or garbled text and endless repetition do not, so each document's characters per
token, share of byte-fallback tokens and token entropy are held against the bands that the
corpus itself shows for the document's language, or for its script if the language is rare.
"""

from __future__ import annotations

import os
import unicodedata
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelshop.llm.rows import drop_rows, row_key, text_parts
from reelshop.session import shared_dir

MEASURES = ("chars_per_token", "byte_share", "token_entropy")
SYMBOLS = b"#*$%&|<>"
#: Tokens over which entropy is taken, so that long and short texts compare.
ENTROPY_WINDOW = 256
#: Distinct words whose tokens a task remembers before it starts afresh.
REMEMBERED_WORDS = 200_000
#: Words in a run that counts as repeated when the text has it twice.
REPEAT_WINDOW = 5

_SCHEMA = ("n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
           "n_repeat_words bigint, n_tokens bigint, chars_per_token double, byte_share double, "
           "token_entropy double, script bigint")
_NAMES = [c.split()[0] for c in _SCHEMA.split(", ")]
_KINDS = [pa.int64() if c.endswith("bigint") else pa.float64() for c in _SCHEMA.split(", ")]


@cache
def _scripts() -> np.ndarray:
    """A number for the script of each code point; 0 for all that are not letters."""
    numbers: dict[str, int] = {}
    found = np.zeros(0x110000, np.int64)
    for c in range(0x20000):
        if chr(c).isalpha():
            script = unicodedata.name(chr(c), "").split(" ")[0].split("-")[0]
            found[c] = numbers.setdefault(script, len(numbers) + 1)
    found[0x20000:0x40000] = numbers["CJK"]
    return found


def main_script(text: str) -> int:
    """The number of the script that most letters of the text have; 0 without letters."""
    count = np.bincount(_scripts()[np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")], minlength=1)
    count[0] = 0
    return int(count.argmax())


class _Words(dict):
    """Numbers words in the order in which they appear."""

    def __missing__(self, word):
        self[word] = number = len(self)
        return number


class TokenMeter:
    """Measures texts with a sentencepiece model; tokenises each distinct word once."""

    def __init__(self, model: bytes):
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.is_byte = np.fromiter(map(self.pieces.is_byte, range(self.pieces.get_piece_size())), bool)
        self._forget()

    def _forget(self):
        self.words = _Words()
        self.tokens = np.empty(0, np.int32)
        self.first = np.zeros(1, np.int64)  # where each word's tokens begin

    def _learn(self) -> None:
        new = list(self.words)[len(self.first) - 1:]
        if new:
            ids = self.pieces.encode([w.decode("utf-8", "replace") for w in new], num_threads=1)
            sizes = np.fromiter(map(len, ids), np.int64, len(ids))
            self.tokens = np.concatenate([self.tokens, np.fromiter(
                (i for word in ids for i in word), np.int32, sizes.sum())])
            self.first = np.concatenate([self.first, self.first[-1] + np.cumsum(sizes)])

    def measure(self, texts: list[str | None]) -> list[tuple]:
        if len(self.words) > REMEMBERED_WORDS:
            self._forget()
        raw = [(t or "").encode("utf-8", "surrogatepass") for t in texts]
        numbers = [np.fromiter(map(self.words.__getitem__, b.split()), np.int64) for b in raw]
        self._learn()
        return [self._one(t or "", b, w) for t, b, w in zip(texts, raw, numbers)]

    def _one(self, text: str, raw: bytes, words: np.ndarray) -> tuple:
        chars = len(text) - sum(map(text.count, " \t\n\v\f\r"))
        symbols = len(raw) - len(raw.translate(None, SYMBOLS))
        lines = [x for x in raw.split(b"\n") if x and not x.isspace()]
        sizes = self.first[words + 1] - self.first[words]
        n = int(sizes.sum())
        tokens = self.tokens[np.repeat(self.first[words] - np.cumsum(sizes) + sizes, sizes) + np.arange(n)]
        return (len(words), chars, symbols, len(lines) - len(set(lines)), repeated_words(words), n,
                chars / n if n else None, float(self.is_byte[tokens].mean()) if n else None,
                window_entropy(tokens), main_script(text))


def repeated_words(words: np.ndarray, window: int = REPEAT_WINDOW) -> int:
    """How many words lie in a window of words that the text holds twice or more."""
    n = len(words) - window + 1
    if n < 2:
        return 0
    key = words[:n]
    for i in range(1, window):  # numbers stand for whole runs, so no two runs can collide
        key = np.unique(key * (int(words.max()) + 1) + words[i:n + i], return_inverse=True)[1]
    twice = np.bincount(key)[key] > 1
    edges = np.zeros(len(words) + 1, np.int64)
    edges[:n] += twice
    edges[window:] -= twice
    return int((np.cumsum(edges[:-1]) > 0).sum())


def window_entropy(tokens: np.ndarray, window: int = ENTROPY_WINDOW) -> float | None:
    """Mean entropy of the windows that cover the tokens, as a share of the greatest possible."""
    n = len(tokens)
    if n < 2:
        return None
    size = min(n, window)
    rows = tokens[:n // size * size].reshape(-1, size)
    if n % size:
        rows = np.concatenate([rows, tokens[None, -size:]])
    rows = np.sort(rows, axis=1)
    new = np.ones(rows.shape, bool)
    new[:, 1:] = rows[:, 1:] != rows[:, :-1]
    runs = np.diff(np.append(np.flatnonzero(new), rows.size))
    return float(1 - (runs * np.log2(runs)).sum() / rows.size / np.log2(size))


def measure_texts(docs: DataFrame, model_path: str) -> DataFrame:
    """``docs`` with every measure of the whole text in the place of ``text``.

    The model is read where the job is planned and travels with the tasks (under 1 MB).
    """
    with open(model_path, "rb") as f:
        model = docs.sparkSession.sparkContext.broadcast(f.read())
    others = [c for c in docs.columns if c != "text"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        meter = TokenMeter(model.value)
        for batch in text_parts(batches):
            measures = list(zip(*meter.measure(batch["text"].to_pylist())))
            yield pa.record_batch([*(batch[c] for c in others), *map(pa.array, measures, _KINDS)],
                                  names=[*others, *_NAMES])

    kinds = dict(docs.dtypes)
    return docs.mapInArrow(run, ", ".join([*(f"{c} {kinds[c]}" for c in others), _SCHEMA]))


def bands(measured: DataFrame, by: str, least_docs: int) -> DataFrame:
    """``(band, <measure>...)``: quartiles of each measure for the values of ``by`` that have
    ``least_docs`` documents or more."""
    return (measured.groupBy(F.col(by).alias("band")).agg(F.count(F.lit(1)).alias("n"), *_quartiles())
            .where(F.col("n") >= least_docs).drop("n"))


def _quartiles() -> list:
    return [F.percentile_approx(c, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)), F.lit(1000)).alias(c)
            for c in MEASURES]


def judge(docs: DataFrame, model_path: str, by: str = "lang", width: float = 2.0,
          least_docs: int = 100, least_words: int = 10, most_repeated: int = 20) -> DataFrame:
    """Measures and verdict for every row of ``docs(doc_id, text, <by>)``.

    Returns ``doc_id, row_key, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed, kept, n_tokens`` and the three tokeniser measures. ``base_failed``: fewer
    than ``least_words`` words, or more than ``most_repeated`` percent of the words in
    repeated runs. ``kept``: not so, and every measure within the band of the document's
    ``by`` value (NULL is a value of its own): ``width`` interquartile ranges outside the
    quartiles. A value with fewer than ``least_docs`` documents takes the band of the text's
    script; where the script is as rare, only ``base_failed`` counts. Texts without letters
    take the band of the whole corpus then. Short texts vary more, so their bands are wider. NULL and empty texts have no words and fail; other columns are ignored; repeated
    rows are judged alike; an empty table gives no rows.
    """
    shared_dir(docs.sparkSession)
    measured = measure_texts(
        docs.select("doc_id", row_key(docs).alias("row_key"), F.col(by).alias("_by"), "text"), model_path
    ).checkpoint()
    enough = measured.where(F.col("n_words") >= least_words)
    own = bands(enough, "_by", least_docs)
    script = bands(enough.where("script <> 0"), "script", least_docs).union(
        enough.agg(F.lit(0).cast("bigint").alias("band"), *_quartiles()))
    slack = F.lit(width) * F.sqrt(1 + F.lit(50) / F.greatest("n_words", F.lit(1)))

    def inside(name, below=True, above=True, floor=0.0):
        q = F.coalesce(F.col(f"own.{name}"), F.col(f"script.{name}"))
        room = slack * F.greatest(q[2] - q[0], F.lit(floor))
        ok = F.lit(True)
        if below:
            ok = ok & (F.col(f"m.{name}") >= q[0] - room)
        if above:
            ok = ok & (F.col(f"m.{name}") <= q[2] + room)
        return F.coalesce(ok, F.lit(True))

    failed = ((F.col("n_words") < least_words)
              | (100 * F.col("n_repeat_words") > most_repeated * F.col("n_words")))
    fits = (inside("chars_per_token", floor=0.05) & inside("byte_share", below=False, floor=0.01)
            & inside("token_entropy", above=False, floor=0.01))
    return (measured.alias("m")
            .join(F.broadcast(own.alias("own")), F.col("m._by").eqNullSafe(F.col("own.band")), "left")
            .join(F.broadcast(script.alias("script")), F.col("m.script") == F.col("script.band"), "left")
            .select("doc_id", "row_key", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                    "n_repeat_words", failed.alias("base_failed"), (~failed & fits).alias("kept"),
                    "n_tokens", *(f"m.{c}" for c in MEASURES)))


def keep_good(docs: DataFrame, model_path: str, **rules) -> DataFrame:
    """``docs`` with all its columns, without the rows that ``judge`` rejects."""
    return drop_rows(docs, judge(docs, model_path, **rules).where("NOT kept"))
