"""Short codes for vectors: each part of a vector is replaced by the nearest entry of a codebook.

Components become integers and are stored in chunks, as codes into a dictionary of the values
that each dimension has in the chunk. To measure distances, the squared differences of every
dictionary value to all codebook entries are tabulated; a part's distance is then a sum of
table rows picked by its codes. All arithmetic is in whole numbers, so results do not depend on
how the rows are spread over tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelshop.session import shared_dir

#: Rows of a chunk; its codes are 16 bits long.
CHUNK_ROWS = 1 << 14
#: Labels whose totals may be sent to every task; more are joined by shuffle.
MOST_BROADCAST = 100_000


def _store(scale: int):
    """Vectors in chunks of one length each, their components as dictionary codes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, CHUNK_ROWS):
                batch = whole.slice(at, CHUNK_ROWS)
                lengths = pc.list_value_length(batch["embedding"]).to_numpy(zero_copy_only=False)
                for length in np.unique(lengths[lengths > 0]):
                    rows = pa.array(np.flatnonzero(lengths == length))
                    flat = batch["embedding"].take(rows).flatten().to_numpy(zero_copy_only=False)
                    scaled = np.floor(flat.astype(np.float64) * scale).reshape(-1, length)
                    if 4 * length * np.abs(scaled).max() ** 2 >= 2 ** 63:
                        raise ValueError("components are too large for distances of 64 bits")
                    found = [np.unique(column, return_inverse=True) for column in scaled.astype(np.int64).T]
                    yield pa.record_batch([
                        pa.array([length], pa.int32()),
                        *(pa.ListArray.from_arrays([0, len(rows)], batch[c].take(rows)) for c in ("vec_id", "label")),
                        pa.array([[len(values) for values, _ in found]], pa.list_(pa.int32())),
                        pa.array([np.concatenate([values for values, _ in found]).tobytes()], pa.binary()),
                        pa.array([np.concatenate([codes for _, codes in found]).astype(np.uint16).tobytes()],
                                 pa.binary())],
                        names=["length", "vec_id", "label", "sizes", "dictionary", "codes"])
    return run


def _dimensions(chunk: dict) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Each dimension's dictionary and the codes of the chunk's rows."""
    ends = np.cumsum(chunk["sizes"].as_py())
    values = np.frombuffer(chunk["dictionary"].as_py(), np.int64)
    codes = np.frombuffer(chunk["codes"].as_py(), np.uint16).reshape(len(ends), -1)
    return zip(np.split(values, ends[:-1]), codes)


def _nearest(dimensions: list, books: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """``(row, part)`` arrays of each part's nearest entry, the lowest at ties, and its squared distance."""
    entries, distances, at = [], [], 0
    for book in books:
        far = np.zeros((len(dimensions[0][1]), len(book)), np.int64)
        for (values, codes), column in zip(dimensions[at:at + book.shape[1]], book.T):
            far += ((values[:, None] - column) ** 2)[codes]
        at += book.shape[1]
        entries.append(far.argmin(axis=1))
        distances.append(far.min(axis=1))
    return np.stack(entries, axis=1), np.stack(distances, axis=1)


def _chunk_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for i in range(batch.num_rows):
            yield {name: batch[name][i] for name in batch.schema.names}


def _lowest_ids(most: int):
    """The vectors with a chunk's ``most`` lowest ids, ties included."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _chunk_rows(batches):
            ids = chunk["vec_id"].values
            rank = pc.rank(ids, sort_keys="ascending", null_placement="at_end", tiebreaker="min")
            low = np.flatnonzero(rank.to_numpy() <= most)
            vectors = np.stack([values[codes[low]] for values, codes in _dimensions(chunk)], axis=1)
            yield pa.record_batch([ids.take(pa.array(low)), pa.array(vectors.tolist(), pa.list_(pa.int64()))],
                                  names=["vec_id", "vector"])
    return run


def _sums(books: list[np.ndarray]):
    """Per dimension and codebook entry, the sum and number of the components assigned to it."""
    cuts = np.cumsum([book.shape[1] for book in books])
    part_of = np.searchsorted(cuts, np.arange(cuts[-1]), side="right")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        width = len(books[0])
        total = np.zeros((len(part_of), width), np.int64)
        count = np.zeros((len(part_of), width), np.int64)
        for chunk in _chunk_rows(batches):
            dimensions = list(_dimensions(chunk))
            entries, _ = _nearest(dimensions, books)
            for d, (values, codes) in enumerate(dimensions):
                entry = entries[:, part_of[d]]
                pairs = np.bincount(codes * np.int64(width) + entry, minlength=len(values) * width).reshape(-1, width)
                total[d] += (pairs * values[:, None]).sum(axis=0)
                count[d] += pairs.sum(axis=0)
        d, entry = np.nonzero(count)
        yield pa.record_batch([pa.array(x) for x in (d, entry, total[d, entry], count[d, entry])],
                              names=["dimension", "entry", "total", "n"])
    return run


def _codes(books: list[np.ndarray]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _chunk_rows(batches):
            entries, distances = _nearest(list(_dimensions(chunk)), books)
            text, width = entries.astype(np.uint8).tobytes().hex(), 2 * len(books)
            yield pa.record_batch([
                chunk["vec_id"].values, chunk["label"].values,
                pa.array([text[i:i + width] for i in range(0, len(text), width)], pa.string()),
                pa.array(distances.sum(axis=1))], names=["vec_id", "label", "code", "error"])
    return run


def compress(vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6,
             scale: int = 4096) -> tuple[DataFrame, list[np.ndarray]]:
    """Codes of ``vectors(vec_id, embedding, label)``, and the codebook of each part.

    The codes are ``(vec_id, label, code, error)``: ``code`` names the nearest codebook entry of
    each part with two hex digits, ``error`` is the squared distance to them. Components count
    in steps of ``1 / scale``, rounded down. The codebooks begin as the vectors with the lowest
    ids and are moved to the mean of their parts ``rounds`` times; an entry without parts stays.

    Vectors that are NULL, empty or hold a NULL, NaN or infinite component are left out, and so
    are those of another length than most. Where the length does not divide by ``parts``, some
    parts are a component longer. NULL ids come last; repeated rows are coded alike; with no
    vectors at all there are no codes and no codebooks. Other columns are ignored.
    """
    if not 1 <= entries <= 256:
        raise ValueError("a codebook has 1 to 256 entries")
    shared_dir(vectors.sparkSession)
    source = vectors.select("vec_id", "label", "embedding").where(
        F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))))
    kinds = dict(source.dtypes)
    chunks = source.mapInArrow(_store(scale), f"length int, vec_id array<{kinds['vec_id']}>, "
                               f"label array<{kinds['label']}>, sizes array<int>, dictionary binary, "
                               "codes binary").checkpoint()
    coded = f"vec_id {kinds['vec_id']}, label {kinds['label']}, code string, error bigint"
    usual = (chunks.groupBy("length").agg(F.sum(F.size("vec_id")).alias("n"))
             .orderBy(F.desc("n"), "length").first())
    if usual is None:
        return vectors.sparkSession.createDataFrame([], coded), []
    chunks = chunks.where(F.col("length") == usual["length"])
    first = (chunks.mapInArrow(_lowest_ids(entries), f"vec_id {kinds['vec_id']}, vector array<bigint>")
             .orderBy(F.asc_nulls_last("vec_id"), "vector").limit(entries).collect())
    cuts = [round(usual["length"] * i / parts) for i in range(1, parts)]
    book = np.array([row["vector"] for row in first], np.int64)
    for _ in range(rounds):
        # One row per dimension and entry, however many vectors there are.
        for d, entry, total, n in (chunks.mapInArrow(_sums(np.split(book, cuts, axis=1)),
                                                     "dimension bigint, entry bigint, total bigint, n bigint")
                                   .groupBy("dimension", "entry").agg(F.sum("total"), F.sum("n")).collect()):
            book[entry, d] = total // n
    books = np.split(book, cuts, axis=1)
    return chunks.mapInArrow(_codes(books), coded), books


def with_label_errors(codes: DataFrame) -> DataFrame:
    """``codes`` with ``label_error``, the sum of ``error`` over all rows of the same label (NULLs together)."""
    shared_dir(codes.sparkSession)
    codes = codes.checkpoint()
    totals = codes.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error")).checkpoint()
    if totals.count() <= MOST_BROADCAST:
        totals = F.broadcast(totals)
    return codes.join(totals, codes["label"].eqNullSafe(F.col("_label"))).drop("_label")


def restore(codes: DataFrame, books: list[np.ndarray], scale: int = 4096) -> DataFrame:
    """``(vec_id, embedding)``: the vectors that the codes stand for."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            entries = np.frombuffer(bytes.fromhex("".join(batch["code"].to_pylist())), np.uint8).reshape(-1, len(books))
            vectors = np.concatenate([book[column] for book, column in zip(books, entries.T)], axis=1) / scale
            yield pa.record_batch([batch["vec_id"], pa.array(vectors.tolist(), pa.list_(pa.float64()))],
                                  names=["vec_id", "embedding"])

    return codes.select("vec_id", "code").mapInArrow(run, f"vec_id {dict(codes.dtypes)['vec_id']}, embedding array<double>")
