"""Repeated passages: text that an earlier document already has, with its place in the original.

Texts are cut into units of some words where these words say so, mostly where sentences begin,
whatever stands around them and however lines are broken. The digests of neighbouring units are
grouped over all documents, and every pair but the earliest is marked. Runs of marked pairs that are long enough to be a passage, not a common
phrase, are what to remove.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from reelshop.llm.rows import row_key, text_parts
from reelshop.session import shared_dir

#: Scripts that put no blanks between words: each letter is a token, and two count as a word.
_DENSE = r"\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}"
_STOPS = ".!?…؟۔।॥።。！？｡"
#: Texts are cut before tokens that rank lowest among so many neighbours on either side.
NEIGHBOURS = 4
#: Units without such a token end after this many.
MOST_TOKENS = 32
#: Characters of a text that are looked at together.
SEGMENT = 1 << 20
_SPACE, _LETTER, _UPPER, _STOP = 1, 2, 4, 8
_BASE, _MIX = 0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9


@cache
def _characters() -> tuple[np.ndarray, np.ndarray]:
    """What each character is, and its lower case; those beyond the last dense script are like that one."""
    letters = [chr(c) if not 0xD800 <= c < 0xE000 else "a" for c in range(0x33480)]
    dense = regex.compile(f"[{_DENSE}]")
    kinds = np.array([_SPACE * c.isspace() | _LETTER * bool(not c.isascii() and dense.match(c)) | _UPPER * c.isupper()
                      | _STOP * (c in _STOPS) for c in letters], np.uint8)
    return kinds, np.array([ord(low) if len(low := c.lower()) == 1 else i for i, c in enumerate(letters)], np.uint64)


@cache
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number and of its inverse, modulo 2^64."""
    up, down = np.full(n + 1, _BASE, np.uint64), np.full(n + 1, pow(_BASE, -1, 2 ** 64), np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(_MIX)
    return x ^ (x >> np.uint64(29))


def _digests(values: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each slice of ``values`` that does not depend on where the slice is."""
    up, down = _powers(max(SEGMENT, 1 << int(len(values)).bit_length()))
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values * up[:len(values)])])
    return _mixed((total[ends] - total[begins]) * down[begins] + (ends - begins).astype(np.uint64))


def units(text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """``(start, end, words, digest)`` of the units of a text; case and blanks do not change a digest."""
    kinds, lower = _characters()
    points = np.minimum(np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4"), len(kinds) - 1)
    kind = kinds[points]
    blank, letter = (kind & _SPACE) > 0, (kind & _LETTER) > 0
    after = np.concatenate([[True], (blank | letter)[:-1]])
    begin = np.flatnonzero(~blank & (after | letter))
    if not len(begin):
        return (np.empty(0, np.int64),) * 3 + (np.empty(0, np.uint64),)
    stop = np.append(np.flatnonzero(blank | after), len(text))
    end = stop[np.searchsorted(stop, begin, side="right")]
    names = _digests(lower[points], begin, end)

    n, at = len(begin), np.arange(len(begin))
    # Where sentences or names begin is a better place to cut than others.
    likely = (kind[begin] & _UPPER > 0) | np.append(False, kind[end - 1][:-1] & _STOP > 0)
    rank = _mixed(names + np.append(names[1:], np.uint64(0)) * np.uint64(3)) >> np.uint64(1) | (~likely).astype(np.uint64) << np.uint64(63)
    cut = (at >= NEIGHBOURS) & (at < n - NEIGHBOURS)
    for step in range(1, NEIGHBOURS + 1):
        cut[step:] &= rank[step:] < rank[:-step]
        cut[:-step] &= rank[:-step] <= rank[step:]
    cut[0] = True
    cut |= (at - np.maximum.accumulate(np.where(cut, at, 0))) % MOST_TOKENS == 0
    opens = np.flatnonzero(cut)
    closes = np.append(opens[1:], n)
    dense = np.concatenate([[0], np.cumsum(letter[begin])])
    return (begin[opens], end[closes - 1], closes - opens - (dense[closes] - dense[opens]) // 2,
            _digests(names, opens, closes))


def _pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each unit with the one before it; the first unit of a text stands alone."""
    for batch in text_parts(batches, most=1 << 20):
        parts = []
        for row, text in enumerate(batch["text"]):
            text = text.as_py() or ""
            found = [(at, units(text[at:at + SEGMENT])) for at in range(0, len(text), SEGMENT)]
            start, end = (np.concatenate([u[i] + at for at, u in found] or [np.empty(0, np.int64)]) for i in (0, 1))
            words, digest = (np.concatenate([u[i] for _, u in found] or [np.empty(0, np.uint64)]) for i in (2, 3))
            if not len(start):
                continue
            pair = _mixed(np.append(np.uint64(0), digest[:-1]) * np.uint64(_BASE) + digest)
            again = np.ones(len(pair), bool)
            again[np.unique(pair, return_index=True)[1]] = False
            parts.append((np.full(len(pair), row), pair.view(np.int64), again, np.arange(len(pair)),
                          np.append(start[:1], start[:-1]), end, words, np.append(0, words[:-1])))
        if parts:
            row, pair, again, *places = (np.concatenate(column) for column in zip(*parts))
            yield pa.record_batch([
                batch["doc_id"].take(pa.array(row)), batch["text_hash"].take(pa.array(row)), pa.array(pair), pa.array(again),
                *(pa.array(x.astype(np.int32)) for x in places)],
                names=["doc_id", "text_hash", "pair", "again", "at", "start", "end", "words", "before"])


def repeated_passages(docs: DataFrame, least_words: int = 25) -> DataFrame:
    """``(doc_id, text_hash, start, end, words, first_doc_id)``: a row per passage to remove.

    ``start`` and ``end`` are character offsets in the text; ``first_doc_id`` is the smallest
    id that has a part of the passage. Documents rank by ``doc_id`` (NULL last), their units
    by place; the earliest occurrence stays. A passage is a run of units with ``least_words``
    words or more, each next to the same unit as in an earlier place; two letters of a script
    without blanks count as a word. Rows repeated under one id count as one document. NULL and
    empty texts have no passages; other columns are ignored.
    """
    source = docs.select("doc_id", row_key(docs)["text"].alias("text_hash"), "text")
    kind = source.schema["doc_id"].dataType.simpleString()
    found = source.mapInArrow(_pairs, f"doc_id {kind}, text_hash bigint, pair bigint, again boolean, at int, "
                                      "start int, end int, words int, before int")
    # Written first, so that the join below can split a pair that a third of all texts have.
    shared_dir(docs.sparkSession)
    repeated = (found.groupBy("pair").agg(F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("n"))
                .where("n > 1").drop("n").checkpoint())
    later = found.join(repeated, "pair").where("again OR NOT doc_id <=> first").drop("pair", "again")
    document = Window.partitionBy("doc_id", "text_hash").orderBy("at")
    # Repeated rows bring each place more than once: they do not end a run.
    ends = F.when(F.col("at") - F.lag("at").over(document) <= 1, 0).otherwise(1)
    return (later.withColumn("ends", ends).withColumn("run", F.sum("ends").over(document))
            .dropDuplicates(["doc_id", "text_hash", "at"])
            .groupBy("doc_id", "text_hash", "run")
            .agg(F.min("start").alias("start"), F.max("end").alias("end"),
                 (F.sum("words") + F.min_by("before", "at")).alias("words"), F.min("first").alias("first_doc_id"))
            .where(F.col("words") >= least_words).drop("run"))


def remove_passages(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """``docs`` with all its columns, its texts without the given passages."""
    spans = passages.groupBy("doc_id", "text_hash").agg(
        F.sort_array(F.collect_list(F.array("start", "end"))).alias("_spans")).select(
        F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"), "_spans")

    @F.pandas_udf(StringType())
    def cut(texts: pd.Series, places: pd.Series) -> pd.Series:
        def one(text, spans):
            if text is None or spans is None:
                return text
            begins = [0, *(int(e) for _, e in spans)]
            return "".join(text[b:e] for b, e in zip(begins, [*(int(s) for s, _ in spans), len(text)]))
        return pd.Series([one(t, s) for t, s in zip(texts, places)], dtype=object)

    key = row_key(docs)
    joined = docs.join(spans, key["id"].eqNullSafe(spans["_id"]) & (key["text"] == spans["_hash"]), "left")
    text = F.when(spans["_spans"].isNotNull(), cut(docs["text"], spans["_spans"])).otherwise(docs["text"])
    return joined.select(*(text.alias("text") if c == "text" else docs[f"`{c}`"] for c in docs.columns))
