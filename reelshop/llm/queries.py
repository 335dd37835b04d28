"""The text jobs over a folder of tables: each takes ``(spark, data_dir)``."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelshop.llm import (bpe, decontaminate, fertility, filter_audit, language, licenses, line_spread,
                          ngram_join, passages, quality_gam, resharding, simhash, vector_codes)
from reelshop.llm.labelled import bounded_sample


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def _fold(folds: int):
    """The fold of a document: its id's CRC-32 modulo the number of folds."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(folds))


def quality_scores(spark: SparkSession, data_dir: str, most_labelled: int = 10_000) -> DataFrame:
    """How likely each document is of good quality, learned from the labelled documents.

    The model learns from at most about ``most_labelled`` documents outside fold 2 of 4;
    ``held_out`` marks that fold, on which the scores can be tested.
    """
    docs = _documents(spark, data_dir)
    labels = (spark.read.parquet(f"{data_dir}/labels.parquet")
              .select("doc_id", F.col("quality").alias("label")).where("label IS NOT NULL").where(_fold(4) != 2))
    sample = bounded_sample(labels, "label", most_labelled).dropDuplicates(["doc_id"])
    model = quality_gam.train(docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id"))
    return quality_gam.score_texts(docs, model).select(
        "doc_id", (_fold(4) == 2).alias("held_out"), "score", "predicted")


def language_predictions(spark: SparkSession, data_dir: str, most_labelled: int = 6_000) -> DataFrame:
    """The language of each document, learned from the documents whose language is known.

    The model learns from at most about ``most_labelled`` documents outside fold 1 of 3;
    ``held_out`` marks that fold.
    """
    docs = _documents(spark, data_dir)
    known = docs.select("doc_id", "lang").where("lang IS NOT NULL").where(_fold(3) != 1)
    sample = bounded_sample(known, "lang", most_labelled).dropDuplicates(["doc_id"])
    model = language.train(docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id"))
    return language.predict_languages(docs, model).select(
        "doc_id", (_fold(3) == 1).alias("held_out"), "lang_pred", "score")


def balanced_shards(spark: SparkSession, data_dir: str, shards: int = 16) -> DataFrame:
    """Documents written to shards of nearly equal bytes, moving as little as possible out of
    the files in which they lie now; returns where each document went."""
    docs = _documents(spark, data_dir).withColumn("file", F.input_file_name())
    return resharding.reshard(docs, "file", shards).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "old_shard")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages that an earlier document already has, with their places in the original texts."""
    return passages.repeated_passages(_documents(spark, data_dir)).drop("text_hash")


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that carry a common license notice."""
    return licenses.find_licenses(_documents(spark, data_dir), licenses.notices(spark))


def tokenizer_fit_rules(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Which documents read like natural text of their language, judged by word counts,
    repetition and how well a public tokeniser fits them."""
    return fertility.judge(_documents(spark, data_dir),
                           model_path or _tokenizer("piece_bpe_32k.model")).drop("row_key")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, word for word or with up to a tenth of its letters changed."""
    return decontaminate.find_leaks(_documents(spark, data_dir),
                                    spark.read.parquet(f"{data_dir}/benchmark.parquet")).drop("row_key")


def cross_site_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the boilerplate lines that many sources share."""
    return (line_spread.remove_boilerplate(_documents(spark, data_dir), removed="removed_lines")
            .select("doc_id", "text", "removed_lines"))


def tokenize_documents(spark: SparkSession, data_dir: str, ranks_path: str | None = None) -> DataFrame:
    """Token counts of all documents, with digests of their ids and of the decoded bytes,
    so that a training set can be checked against its source."""
    ranks = bpe.read_ranks(ranks_path or _tokenizer("byte_bpe_multi_50k.tiktoken"))
    return token_digests(bpe.decode(bpe.encode(_documents(spark, data_dir), ranks), ranks))


def token_digests(encoded: DataFrame, *more: str) -> DataFrame:
    """``doc_id``, ``more`` columns, ``n_tokens``, ``ids_sha256`` and ``decoded_sha256`` of
    ``encoded(doc_id, ids, decoded)``."""
    return encoded.select(
        "doc_id", *more, F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document: SimHash fingerprints at most two bits apart."""
    return simhash.near_duplicates(_documents(spark, data_dir)).select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five document filters remove at each step of every order in which they could run, by
    language, so that redundant and costly filters show."""
    return filter_audit.interactions(filter_audit.failure_counts(
        _documents(spark, data_dir), spark.read.parquet(f"{data_dir}/labels.parquet")))


def compressed_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight-byte codes of all embeddings, with the error of each and of its label, and a digest of
    the codebooks that restore them."""
    codes, books = vector_codes.compress(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
    entries = ",".join(str(x) for book in books for x in book.ravel())
    return vector_codes.with_label_errors(codes).select(
        "vec_id", "code", "error", "label_error",
        F.lit(hashlib.sha256(entries.encode()).hexdigest()).alias("codebooks_sha256"))


def similar_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of documents that share four fifths of their five-word runs, however each was edited."""
    return ngram_join.similar_groups(_documents(spark, data_dir))
