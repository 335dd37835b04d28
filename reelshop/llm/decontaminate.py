"""Finds passages of benchmark items in documents, also where a few letters were changed.

Windows as long as an item are embedded by a random walk that turns edit distance into
Hamming distance (Chakraborty, Goldenberg and Koucky): each step writes the current letter
and, depending on random bits for that step and letter, moves on or stays. Two texts a few
edits apart soon walk in step again, so samples of the two walks are often equal. Repeated
samples find such windows with a chosen recall, and the exact edit distance decides.

Windows are only placed where the document has several of the item's rarest words at about
the right distances. A passage within the edit budget keeps enough of its words for that.
In scripts without blanks, pairs of neighbouring letters stand for words. Long items are
searched for in parts, since their leaked passages are seldom whole.
"""

from __future__ import annotations

import re
import warnings
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelshop.llm.rows import drop_rows, row_key, text_parts

#: Letters sampled from a walk; more make chance matches rarer and need more repeats.
SAMPLED = 6
#: Numbers of repeats among which the search looks for the recall, fewest first.
REPEATS = (96, 192, 384)
#: Of the words that the allowed edits must leave whole, the share that has to be found near
#: their places before a window is embedded. The first that reaches the recall is taken.
NEEDED_SHARES = (0.5, 0.25, 0.0)
#: Items of more bytes are searched for in parts of at most about this size.
PART_BYTES = 512
#: Longer words are cut from their start on, so that a text without any blanks has words too.
LONGEST_WORD = 64
_SPOTS = 1 << 15
#: Parts of benchmark items held by a task at a time; larger benchmarks take several passes.
PARTS_PER_PASS = 20_000
#: Edited copies of items from which recall is measured (fewer for small benchmarks).
TRIALS = 600
#: Letters of scripts without blanks (Thai, Lao, Tibetan, Burmese, Khmer, kana and Han), for Spark and as UTF-8 bytes.
DENSE = r"[\x{0E00}-\x{0FFF}\x{1000}-\x{10BF}\x{1780}-\x{17FF}\x{3000}-\x{9FFF}\x{20000}-\x{3FFFF}]"
_DENSE = (rb"(?:\xE0[\xB8-\xBF]|\xE1[\x80-\x82\x9E\x9F]|[\xE3-\xE9][\x80-\xBF]|\xF0[\xA0-\xBF][\x80-\xBF])"
          rb"[\x80-\xBF]")
_PIECES = re.compile(rb"(?=(%b(?:%b)?))%b|(?:(?!%b)[^ ]){1,%d}" % (_DENSE, _DENSE, _DENSE, _DENSE, LONGEST_WORD))
_MAYBE_DENSE = re.compile(rb"[\xE0\xE1\xE3-\xE9\xF0]")


def plain(text: str | None) -> bytes:
    """The text in lower case, with single blanks for white space."""
    return b" ".join((text or "").lower().encode("utf-8", "surrogatepass").split())


def words_of(text: bytes) -> tuple[list[bytes], np.ndarray]:
    """The words of a plain text and where they begin; in scripts without blanks, all pairs of neighbours."""
    words = text.split()
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    if sizes.max(initial=0) <= LONGEST_WORD and not _MAYBE_DENSE.search(text):
        return words, np.cumsum(sizes + 1) - sizes - 1
    found = [(m[1] or m[0], m.start()) for m in _PIECES.finditer(text)]
    return [w for w, _ in found], np.array([at for _, at in found], np.int64)


def edited(text: bytes, edits: int, rng: np.random.Generator) -> bytes:
    """``text`` with that many random single-letter changes, insertions and deletions."""
    out = bytearray(text)
    for at, kind, letter in zip(rng.integers(0, len(text), edits), rng.integers(0, 3, edits),
                                rng.integers(97, 123, edits)):
        at = min(int(at), len(out) - 1)
        if kind == 0:
            out[at] = letter
        elif kind == 1:
            out.insert(at, letter)
        elif len(out) > 1:
            del out[at]
    return bytes(out)


def edit_distance_within(item: bytes, text: bytes) -> int:
    """Fewest edits that turn ``item`` into some part of ``text``."""
    if item in text:
        return 0
    letters = np.frombuffer(text, np.uint8)
    steps = np.arange(len(letters) + 1)
    row = np.zeros(len(letters) + 1, np.int64)
    for n, letter in enumerate(item, 1):
        new = np.minimum(row + 1, n)
        new[1:] = np.minimum(new[1:], row[:-1] + (letters != letter))
        new[0] = n
        row = np.minimum.accumulate(new - steps) + steps
    return int(row.min())


class Walks:
    """Samples of random walks over byte strings of up to ``longest`` bytes."""

    def __init__(self, longest: int, repeats: int, seed: int = 7):
        rng = np.random.default_rng(seed)
        self.repeats = repeats
        self.moves = rng.integers(0, 2, (repeats, 256, 3 * longest), np.uint8)
        self.share = np.sort(rng.random((repeats, SAMPLED)), axis=1)

    def first(self, repeats: int) -> Walks:
        """The first of these walks."""
        fewer = object.__new__(Walks)
        fewer.repeats, fewer.moves, fewer.share = repeats, self.moves[:repeats].copy(), self.share[:repeats]
        return fewer

    def sample(self, texts: list[bytes], sizes: np.ndarray) -> np.ndarray:
        """``(text, repeat, letter)``: the letters at sampled steps of each text's walks.

        Steps are sampled over the walk of an item of ``sizes`` bytes.
        """
        n = len(texts)
        width = max(map(len, texts), default=0) + 1
        letters = np.frombuffer(b"".join(t.ljust(width, b"\0") for t in texts), np.uint8)
        base = (np.arange(n) * width)[:, None]
        at = np.zeros((n, self.repeats), np.int64)
        wanted = (self.share[None] * (3 * sizes)[:, None, None]).astype(np.int64)
        found = np.zeros((n, self.repeats, SAMPLED), np.uint8)
        which = np.arange(self.repeats)[None]
        for step in range(int(3 * sizes.max(initial=0))):
            now = letters[base + at]
            np.copyto(found, now[:, :, None], where=wanted == step)
            at = np.minimum(at + self.moves[which, now, step], width - 1)
        return found


class Benchmark:
    """The items of one pass, in parts, with the parts' rare words and walk samples."""

    def __init__(self, items: list[tuple], max_edits: float, recall: float):
        self.ids = [i for i, _ in items]
        self.texts: list[bytes] = []
        owners, words, places = [], [], []
        for owner, (_, text) in enumerate(items):
            text = plain(text)
            found, at = words_of(text)
            parts = max(1, -(-len(text) // PART_BYTES))
            cuts = np.unique(np.searchsorted(at, np.arange(parts) * len(text) / parts)).tolist()
            known = set()
            for begin, end in zip(cuts, [*cuts[1:], len(found)]):
                part = text[at[begin]:at[end] if end < len(found) else None].rstrip() if end > begin else b""
                if part and part not in known:
                    known.add(part)
                    owners.append(owner)
                    self.texts.append(part)
                    words.append(found[begin:end])
                    places.append(at[begin:end] - at[begin])
        self.owner = np.array(owners, np.int64)
        self.sizes = np.array([len(t) for t in self.texts], np.int64)
        self.edits = np.minimum((max_edits * self.sizes).astype(np.int64), [max(0, len(w) - 1) for w in words])
        self._prepare(words, places, recall)

    def _index(self, words: list[list[bytes]], places: list[np.ndarray], share: float) -> None:
        """Where the rarest words of each part stand, and how many of them a window needs."""
        self.needed = np.array([max(1, int(share * (len(w) - int(k)))) for w, k in zip(words, self.edits)], np.int64)
        common = Counter(w for ws in words for w in ws)
        found = defaultdict(list)
        for part, ws in enumerate(words):
            rare = sorted(range(len(ws)), key=lambda i: (common[ws[i]], -len(ws[i]), i))
            for i in rare[:int(self.edits[part] + self.needed[part])]:
                found[ws[i]].append((part, int(places[part][i])))
        self.words = {w: i for i, w in enumerate(found)}
        self.first = np.cumsum([0] + [len(p) for p in found.values()])
        self.place_item, self.place_at = np.array([p for ps in found.values() for p in ps], np.int64).reshape(-1, 2).T

    def _prepare(self, words: list[list[bytes]], places: list[np.ndarray], recall: float) -> None:
        """Choose the strictest word filter and the fewest repeats that reach the recall.

        It is measured through the whole search: on copies with as many edits as allowed, between
        other items' texts.
        """
        rng = np.random.default_rng(11)
        chosen = np.resize(np.arange(len(self.texts)), min(TRIALS, 3 * len(self.texts)))
        around = rng.permutation(chosen)
        trials = [b" ".join((self.texts[o], edited(self.texts[i], int(self.edits[i]), rng), self.texts[o]))
                  for i, o in zip(chosen, around)]
        reached = 0.0
        for share in NEEDED_SHARES:
            self._index(words, places, share)
            found = [(n, start) for n, text in enumerate(trials)
                     for item, start in self.windows(*words_of(text)) if item == chosen[n]]
            if len({n for n, _ in found}) < recall * len(trials):
                continue
            trial = np.array([n for n, _ in found])
            item = chosen[trial]
            texts = [trials[n][s:s + int(self.sizes[i])] for (n, s), i in zip(found, item)]
            for repeats in REPEATS:
                walks = Walks(int(self.sizes.max()), repeats)
                equal = self._near(walks, texts, item)
                hit = np.zeros((len(trials), repeats), bool)
                np.logical_or.at(hit, trial, equal)
                share_found = np.logical_or.accumulate(hit, axis=1).mean(axis=0)
                reached = max(reached, float(share_found[-1]))
                if share_found[-1] >= recall:
                    self.walks = walks.first(int(np.argmax(share_found >= recall)) + 1)
                    self.samples = np.concatenate([
                        self.walks.sample(self.texts[i:i + 1000], self.sizes[i:i + 1000])
                        for i in range(0, len(self.texts), 1000)])
                    return
        raise ValueError(f"the search finds {reached:.3f} of the edited copies at most, not {recall}: "
                         "allow fewer edits or a lower recall")

    def _near(self, walks: Walks, texts: list[bytes], item: np.ndarray) -> np.ndarray:
        """``(text, repeat)``: whether a text's samples equal those of its item."""
        return np.concatenate([
            (walks.sample(texts[i:i + 500], self.sizes[item[i:i + 500]])
             == walks.sample([self.texts[j] for j in item[i:i + 500]], self.sizes[item[i:i + 500]])).all(axis=2)
            for i in range(0, len(texts), 500)])

    def windows(self, words: list[bytes], places: np.ndarray) -> list[tuple[int, int]]:
        """Parts of items and the places in a text where a window of each may begin."""
        number = np.fromiter(map(self.words.get, words, repeat(-1)), np.int64, len(words))
        known = np.flatnonzero(number >= 0)
        if len(known) < self.needed.min(initial=1):
            return []
        at = places[known]
        number = number[known]
        n = self.first[number + 1] - self.first[number]
        place = np.repeat(self.first[number] - np.cumsum(n) + n, n) + np.arange(n.sum())
        item = self.place_item[place]
        start = np.repeat(at, n) - self.place_at[place]
        # Edits shift the words of a passage by `edits` at most: they share one of two
        # overlapping cells of twice that width.
        cell = start // (self.edits[item] + 1)
        # Counts by a hash of item and cell show cheaply where too few words lie.
        spot = (item * 40_503 + cell) % _SPOTS
        count = np.bincount(spot, minlength=_SPOTS)
        near = count[spot] + np.maximum(count[spot - 1], count[(spot + 1) % _SPOTS])
        likely = np.flatnonzero(near >= self.needed[item])
        if not len(likely):
            return []
        item, start, cell, offset = (x[likely] for x in (item, start, cell, self.place_at[place]))
        span = int(at[-1]) + int(self.sizes.max()) + 3
        keys = item * 2 * span + cell + span
        keys = np.concatenate([keys, keys + 1])
        order = np.argsort(keys, kind="stable")
        keys = keys[order]
        begins = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
        ends = np.append(begins[1:], len(keys))
        enough = ends - begins >= self.needed[(keys[begins] - 1) // (2 * span)]
        found = set()
        for begin, end in zip(begins[enough], ends[enough]):
            one = order[begin:end] % len(start)
            first = one[np.argmin(offset[one])]  # the item's first word found is shifted least
            if len(set(offset[one].tolist())) >= self.needed[item[first]]:
                found.add((int(item[first]), max(0, int(start[first]))))
        return sorted(found)

    def leaks(self, texts: list[str | None]) -> list[tuple[int, int, int, int]]:
        """``(text, item, edits, first word)`` for every item that a text holds a passage of."""
        place: list[tuple[int, int, int]] = []
        joined: dict[int, bytes] = {}
        for n, text in enumerate(texts):
            text = plain(text)
            windows = self.windows(*words_of(text))
            if windows:
                joined[n] = text
                place += ((n, item, start) for item, start in windows)
        best: dict[tuple[int, int], tuple[int, int]] = {}
        for at in range(0, len(place), 2000):
            part = place[at:at + 2000]
            item = np.array([i for _, i, _ in part])
            windows = [joined[n][s:s + int(self.sizes[i])] for n, i, s in part]
            near = (self.walks.sample(windows, self.sizes[item]) == self.samples[item]).all(axis=2).any(axis=1)
            for (n, i, s), close in zip(part, near):
                owner = int(self.owner[i])
                known = best.get((n, owner))
                if not close or known and known[0] == 0:
                    continue
                room = int(self.edits[i]) + 1
                edits = edit_distance_within(
                    self.texts[i], joined[n][max(0, s - room):s + int(self.sizes[i]) + 2 * room])
                if edits <= self.edits[i] and (not known or edits < known[0]):
                    best[n, owner] = (edits, joined[n].count(b" ", 0, s))
        return [(n, i, edits, word) for (n, i), (edits, word) in best.items()]


def find_leaks(docs: DataFrame, benchmark: DataFrame, max_edits: float = 0.1, recall: float = 0.99,
               least_words: int = 5) -> DataFrame:
    """``(doc_id, row_key, item_id, edits, first_word)``: a row per document and leaked item.

    ``edits`` single-byte changes, at most ``max_edits`` of the item's length, turn the item
    into a part of the document. Case and the kind of white space do not count. An item of more
    than ``PART_BYTES`` is cut into even parts, and leaks where a document holds any of them.
    ``recall`` is the share of copies edited that much which the search must find; copies
    with fewer edits are found more often. A recall out of reach is an error. Items with fewer
    than ``least_words`` words cannot be told from chance: they are left out with a warning; in
    scripts without blanks, four letters count as a word. NULL and empty texts hold nothing;
    repeated rows each get their rows; empty tables give none; other columns are ignored.
    """
    item_kind = benchmark.schema["item_id"].dataType.simpleString()
    known = benchmark.select("item_id", "text").where(F.trim("text") != "").distinct().withColumn(
        "long_enough", F.size(F.split(F.trim("text"), "\\s+")) + F.regexp_count("text", F.lit(DENSE)) / 4 >= least_words)
    parts, short = known.agg(
        F.sum(F.when(F.col("long_enough"), F.ceil(F.octet_length("text") / PART_BYTES))),
        F.count_if(~F.col("long_enough"))).first()
    if short:
        warnings.warn(f"{short} benchmark items have fewer than {least_words} words and are not searched for")
    items = known.where("long_enough").drop("long_enough")
    passes = max(1, -(-(parts or 0) // PARTS_PER_PASS))
    source = docs.select("doc_id", row_key(docs).alias("row_key"), "text")
    kinds = dict(source.dtypes)
    schema = (f"doc_id {kinds['doc_id']}, row_key {kinds['row_key']}, item_id {item_kind}, "
              "edits int, first_word int")
    found = None
    for n in range(passes):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == n).collect()
        if rows:
            part = source.mapInArrow(_search(source, rows, max_edits, recall), schema)
            found = part if found is None else found.union(part)
    return found if found is not None else docs.sparkSession.createDataFrame([], schema)


def _search(source: DataFrame, rows: list, max_edits: float, recall: float):
    items = sorted(((r["item_id"], r["text"]) for r in rows), key=lambda r: (r[0] is None, r[0] or 0, r[1]))
    shared = source.sparkSession.sparkContext.broadcast(Benchmark(items, max_edits, recall))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in text_parts(batches):
            leaks = known.leaks(batch["text"].to_pylist())
            at = pa.array([n for n, *_ in leaks], pa.int64())
            yield pa.record_batch([
                batch["doc_id"].take(at), batch["row_key"].take(at),
                pa.array([known.ids[i] for _, i, *_ in leaks]) if leaks else pa.array([], pa.int64()),
                pa.array([x[2] for x in leaks], pa.int32()), pa.array([x[3] for x in leaks], pa.int32())],
                names=["doc_id", "row_key", "item_id", "edits", "first_word"])

    return run


def keep_uncontaminated(docs: DataFrame, benchmark: DataFrame, **search) -> DataFrame:
    """``docs`` with all its columns, without the rows in which ``find_leaks`` finds an item."""
    return drop_rows(docs, find_leaks(docs, benchmark, **search))
