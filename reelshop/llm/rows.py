"""Small helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F


def row_key(docs: DataFrame):
    """What tells one document row from another: its id and a hash of its text.

    Repeated rows share a key and are treated alike; two different texts under one id
    are not confused with each other.
    """
    return F.struct(docs["doc_id"].alias("id"),
                    F.xxhash64(F.coalesce(docs["text"], F.lit(""))).alias("text"))


def drop_rows(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """``docs`` with all its columns, without the rows whose ``row_key`` is in ``rejected.row_key``.

    NULL ids compare as equal. Only keys are shuffled against the documents, and adaptive
    execution broadcasts them when it has measured them to be few.
    """
    gone = rejected.select(F.col("row_key.id").alias("_gone_id"),
                           F.col("row_key.text").alias("_gone_text")).distinct()
    key = row_key(docs)
    return docs.join(gone, key["id"].eqNullSafe(F.col("_gone_id"))
                     & (key["text"] == F.col("_gone_text")), "left_anti")


def written(table: DataFrame, **totals: Column) -> tuple[DataFrame, dict]:
    """A checkpoint of ``table``, and its number of ``rows`` and other ``totals``, which are found while it is written."""
    seen = Observation()
    table = table.observe(seen, F.count(F.lit(1)).alias("rows"), *(c.alias(name) for name, c in totals.items())).checkpoint()
    return table, seen.get


def text_parts(batches: Iterator[pa.RecordBatch], column: str = "text",
               most: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """The batches in slices of about ``most`` bytes of text, at least a row each."""
    for batch in batches:
        size = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(size, dtype=np.int64) // most
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for begin, end in zip(cuts, cuts[1:]):
            if end > begin:
                yield batch.slice(begin, end - begin)
