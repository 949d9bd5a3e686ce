"""The operators applied to the tables of a data folder.

Each function takes ``(spark, data_dir)``, reads whole tables and returns the
operator's result, with token ids and long texts as counts and digests.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bourse.llm import (byte_bpe, exact_dedup, language, mixing, packing, passages, quality,
                        simhash, token_shards, toxicity, vector_codes)
from bourse.llm.staging import staged
from bourse.sources.tables import table_path

#: A document counts as toxic from this score on.
TOXIC_SCORE = 0.3


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "documents"))


def fold(folds: int) -> Column:
    """A document's fold, from its id alone."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every piece of every document in training sequences of up to 2048 tokens."""
    pieces = packing.pack_documents(read_documents(spark, data_dir))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset", "context", "step_group")


def byte_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count and digests of each document's byte-level BPE ids and of
    the bytes that they decode to."""
    encoded = byte_bpe.encode_documents(read_documents(spark, data_dir))
    return encoded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of each document and its offending sentences; a quarter
    of the documents is held out from learning."""
    docs = read_documents(spark, data_dir)
    labels = spark.read.parquet(table_path(data_dir, "labels"))
    model = toxicity.fit_on_labels(docs, labels, fold(4) != 2)
    return toxicity.score_documents(docs, model).select(
        "doc_id", F.coalesce(fold(4) == 2, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"), "offending")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of each document."""
    return simhash.near_duplicates(read_documents(spark, data_dir))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of each document; a fifth is held out from learning."""
    docs = read_documents(spark, data_dir)
    model = language.fit_on_documents(docs, fold(5) != 0)
    return language.predict_languages(docs, model).select(
        "doc_id", F.coalesce(fold(5) == 0, F.lit(False)).alias("held_out"), "lang_pred", "score")


def training_order_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes all documents as token shards; returns where each sequence lies."""
    return token_shards.write_token_shards(read_documents(spark, data_dir))


def exact_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group of equal texts and the row that stays, for each document."""
    return exact_dedup.exact_duplicates(read_documents(spark, data_dir))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words in repeated passages of each document, and a digest of the others."""
    return passages.remove_passages(read_documents(spark, data_dir)).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict of the quality rules for each document."""
    return quality.quality_verdicts(read_documents(spark, data_dir))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of all sources by weight takes from each document."""
    return mixing.mix_sources(read_documents(spark, data_dir))


def compressed_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Code and error of each embedding, the error of all with its label, and a
    digest of the codebooks."""
    coded, books = vector_codes.compress_vectors(spark.read.parquet(table_path(data_dir, "embeddings")))
    digits = F.transform("codes", lambda c: F.lpad(F.lower(F.hex(c)), 2, "0"))
    rows = coded.select("doc.vec_id", "doc.label", F.array_join(digits, "").alias("code"),
                        F.aggregate("errors", F.lit(0).cast("long"), lambda a, x: a + x).alias("error"))
    # Written first, so that Spark knows its size when it picks the join.
    by_label = staged(rows.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error")), "labels")
    digest = hashlib.sha256(",".join(map(str, books.reshape(-1).tolist())).encode()).hexdigest()
    return rows.join(by_label, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
