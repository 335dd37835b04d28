"""Byte-level BPE encoding and decoding of a corpus, each distinct word encoded once.

A corpus repeats its words, so texts are cut into pieces (a word with its blank and
punctuation), and each block of documents sends only its distinct pieces. They meet in one
shuffle, where each distinct piece is encoded once; the ids return to the blocks and are put
together by position.
"""

from __future__ import annotations

import base64
import re
import zlib
from array import array
from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
import tiktoken
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: How a text is split before byte pairs are merged; merges never cross a split.
SPLIT_PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
#: A block is closed at this many distinct pieces or characters, which bounds a task's memory.
BLOCK_PIECES = 200_000
BLOCK_CHARS = 8 << 20
BLOCK_ROWS = 50_000
#: Distinct pieces whose ids a task remembers before it starts afresh.
REMEMBERED = 300_000

_split = regex.compile(SPLIT_PATTERN)
#: Texts that cannot simply be cut at their blanks. (Python's \s covers all that the pattern's does.)
_odd = re.compile(r" (?:\s|\Z)|\0")


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ids from a rank file: base64 token, blank, id on each line."""
    with open(path, "rb") as f:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}


def pieces(text: str) -> list[str]:
    """The text cut where pre-tokens end, mostly before blanks.

    A blank before a visible character always begins a pre-token, so texts are cut there
    without matching the pattern. Pieces are written without that blank; pieces that have
    none begin with a zero character instead.
    """
    if _odd.search(text):
        return ["\0" + word for word in _split.findall(text)]
    found = text.split(" ")
    found[0] = "\0" + found[0]
    return found


def piece_text(piece: str) -> str:
    return piece[1:] if piece[:1] == "\0" else " " + piece


class _Numbers(dict):
    """Numbers pieces in the order in which they appear."""

    def __missing__(self, piece):
        self[piece] = number = len(self)
        return number


class Block:
    """Documents whose pieces are numbered together."""

    def __init__(self, place: int):
        self.place = place
        self.pieces = _Numbers()
        self.doc_ids: list = []
        self.numbers: list[bytes] = []
        self.size = 0

    def add(self, doc_id, text: str) -> None:
        found = pieces(text)
        self.doc_ids.append(doc_id)
        self.numbers.append(pack(np.fromiter(map(self.pieces.__getitem__, found), "<u4", len(found))))
        self.size += len(text)

    def key(self) -> int:
        """A hash of the block's place in the table and of its pieces in order.

        Blocks of equal texts have keys of their own, so that they spread over tasks.
        """
        text = "\1".join(self.pieces).encode("utf-8", "surrogatepass")
        return int(np.uint64(xxhash.xxh64_intdigest(text, self.place)).astype(np.int64))


def pack(numbers: np.ndarray) -> bytes:
    """Numbers as compressed byte planes: most are small, so the upper planes nearly vanish."""
    return zstandard.compress(numbers.view(np.uint8).reshape(-1, 4).T.tobytes(), 1)


def unpack(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(4, -1)
    return np.ascontiguousarray(planes.T).view("<u4").ravel()


def gather(values: np.ndarray, first: np.ndarray, size: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """The runs of ``size[i]`` values from ``first[i]`` on for each chosen i, joined."""
    sizes = size[chosen]
    ends = np.cumsum(sizes)
    total = int(ends[-1]) if len(ends) else 0
    return values[np.repeat(first[chosen] - ends + sizes, sizes) + np.arange(total)]


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Block]:
    context = TaskContext.get()
    places = count((context.partitionId() if context else 0) << 32)
    block = Block(next(places))
    for batch in batches:
        for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
            block.add(doc_id, text.as_py() or "")
            if (len(block.pieces) >= BLOCK_PIECES or block.size >= BLOCK_CHARS
                    or len(block.doc_ids) >= BLOCK_ROWS):
                yield block
                block = Block(next(places))
    if block.doc_ids:
        yield block


def _send_pieces(packets: int):
    """Each block's distinct pieces in packets by hash, so that equal pieces meet."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches):
            texts = [p.encode("utf-8", "surrogatepass") for p in block.pieces]
            packet = np.fromiter(map(zlib.crc32, texts), np.int64, len(texts)) % packets
            order = np.argsort(packet, kind="stable")
            sizes = np.fromiter(map(len, texts), "<u4", len(texts))
            used, begins = np.unique(packet[order], return_index=True)
            parts = np.split(order, begins[1:])
            yield pa.record_batch([
                pa.array(used), pa.array(np.full(len(used), block.key())),
                pa.array([pack(np.diff(p, prepend=0).astype("<u4")) for p in parts], pa.binary()),
                pa.array([pack(sizes[p]) for p in parts], pa.binary()),
                pa.array([zstandard.compress(b"".join([texts[i] for i in p.tolist()]), 3) for p in parts],
                         pa.binary())], names=["packet", "block", "numbers", "sizes", "values"])

    return run


def _encode_pieces(shared):
    """Encode each distinct piece of a packet once and send its ids back to the blocks."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=shared.value,
                                   special_tokens={})
        known: dict[bytes, bytes] = {}
        for batch in batches:
            for sizes, values, block, numbers in zip(*(
                    batch[c].to_pylist() for c in ("sizes", "values", "block", "numbers"))):
                text, ends = zstandard.decompress(values), np.cumsum(unpack(sizes), dtype=np.int64).tolist()
                found = []
                for begin, end in zip([0, *ends], ends):
                    piece = text[begin:end]
                    ids = known.get(piece)
                    if ids is None:
                        ids = known[piece] = array("I", tokens.encode_ordinary(
                            piece_text(piece.decode("utf-8", "surrogatepass")))).tobytes()
                    found.append(ids)
                if len(known) > REMEMBERED:
                    known.clear()
                yield pa.record_batch([
                    pa.array([block]), pa.array([numbers], pa.binary()),
                    pa.array([pack(np.fromiter(map(len, found), "<u4", len(found)) // 4)], pa.binary()),
                    pa.array([pack(np.frombuffer(b"".join(found), "<u4"))], pa.binary())],
                    names=["block", "numbers", "sizes", "values"])

    return run


def _block_positions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = None

    def typed(batches):
        nonlocal kind
        for batch in batches:
            kind = batch.schema.field("doc_id").type
            yield batch

    for block in _blocks(typed(batches)):
        n = len(block.doc_ids)
        yield pa.record_batch([
            pa.array(np.full(n, block.key())), pa.array(np.full(n, len(block.pieces), np.int32)),
            pa.array(block.doc_ids, kind), pa.array(block.numbers, pa.binary())],
            names=["block", "n_pieces", "doc_id", "numbers"])


def _assemble(packets: pa.Table, docs: pa.Table) -> pa.Table:
    """Put the ids of a block's pieces in the places that its documents have them."""
    parts = {tuple(row.values()) for row in packets.select(["numbers", "sizes", "values"]).to_pylist()}
    order = np.concatenate([np.zeros(0, np.int64), *(
        np.cumsum(unpack(n), dtype=np.int64) for n, _, _ in parts)])
    sizes = np.concatenate([np.zeros(0, np.int64), *(unpack(s).astype(np.int64) for _, s, _ in parts)])
    values = np.concatenate([np.zeros(0, "<u4"), *(unpack(v) for _, _, v in parts)]).view("<i4")
    if docs.num_rows and len(order) != docs["n_pieces"][0].as_py():
        raise RuntimeError("the documents changed between two reads: store them in files first")
    first, size = np.zeros(len(order), np.int64), np.zeros(len(order), np.int64)
    first[order], size[order] = np.cumsum(sizes) - sizes, sizes
    runs = [gather(values, first, size, unpack(x.as_py())) for x in docs["numbers"]]
    ends = np.concatenate([[0], np.cumsum([len(r) for r in runs], dtype=np.int64)])
    tokens = pa.array(np.concatenate([values[:0], *runs]), pa.int32())
    return pa.table([docs["doc_id"], pa.ListArray.from_arrays(pa.array(ends, pa.int32()), tokens)],
                    names=["doc_id", "ids"])


def encode(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``(doc_id, ids)``: the token ids of every text of ``docs(doc_id, text)``.

    NULL and empty texts have no ids; repeated rows are encoded alike; an empty table gives
    no rows; other columns are ignored. ``docs`` is read twice and must give the same rows
    in the same order both times, as a table in files does; otherwise the job fails rather
    than mix up words. The ranks of one vocabulary (about a megabyte) go to every task.
    """
    spark = docs.sparkSession
    source = docs.select("doc_id", "text")
    packets = 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    packed = "numbers binary, sizes binary, values binary"
    ids = (source.mapInArrow(_send_pieces(packets), f"packet bigint, block bigint, {packed}")
           .repartition("packet")
           .mapInArrow(_encode_pieces(spark.sparkContext.broadcast(ranks)), f"block bigint, {packed}"))
    kind = source.schema["doc_id"].dataType.simpleString()
    positions = source.mapInArrow(
        _block_positions, f"block bigint, n_pieces int, doc_id {kind}, numbers binary")
    return (ids.groupBy("block").cogroup(positions.groupBy("block"))
            .applyInArrow(_assemble, f"doc_id {kind}, ids array<int>"))


def decode(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``encoded`` with the column ``decoded``: the bytes that its column ``ids`` stands for.

    Every id is looked up in the table of token bytes, which goes to every task. NULL ids
    give NULL, an empty list gives no bytes, and an unknown id is an error.
    """
    table = [b""] * (max(ranks.values(), default=-1) + 1)
    for token, rank in ranks.items():
        table[rank] = token
    sizes = np.array([len(t) for t in table], np.int64)
    shared = encoded.sparkSession.sparkContext.broadcast(
        (np.frombuffer(b"".join(table), np.uint8), np.cumsum(sizes) - sizes, sizes))

    @F.pandas_udf("binary")
    def token_bytes(lists: pd.Series) -> pd.Series:
        return pd.Series([None if ids is None else gather(*shared.value, np.asarray(ids, np.int64)).tobytes()
                          for ids in lists], dtype=object)

    return encoded.withColumn("decoded", token_bytes("ids"))
