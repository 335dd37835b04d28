"""Turns raw documents into token ids for training: each stage works on what the last one kept."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelshop.llm import bpe, decontaminate, fertility, line_spread, simhash
from reelshop.llm.queries import token_digests
from reelshop.session import run_dir


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, repeat themselves or do not read like their language.

    NULL and empty texts are too short. Repeated rows are judged alike.
    """
    return fertility.keep_good(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def boilerplate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut lines that stand in unrelated documents of many sources, and count ``n_chars`` anew if there is one.

    No row is dropped: a text may end up empty, and a NULL one stays NULL.
    """
    cut = line_spread.remove_boilerplate(docs)
    if "n_chars" not in docs.columns:
        return cut
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group whose fingerprints differ in two bits or fewer.

    NULL and empty texts form one group. Rows repeated under the id that stays are all kept.
    """
    return simhash.keep_one_per_group(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item; NULL and empty texts hold none."""
    return decontaminate.keep_uncontaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids per document, with digests that let a reader check what the ids decode to.

    A NULL text counts as empty and has no ids. Each repeated row gets its own result.
    """
    ranks = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    coded = bpe.decode(bpe.encode(docs, ranks), ranks)
    return token_digests(coded, "ids")


STAGES = [
    ("quality_rules", quality_rules),
    ("boilerplate_lines", boilerplate_lines),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("tokens", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each stage's result is written and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    out = run_dir(spark, "corpus_pipeline")
    for number, (name, stage) in enumerate(STAGES, 1):
        path = f"{out}/{number}_{name}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
