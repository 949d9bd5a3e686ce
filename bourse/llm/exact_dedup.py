"""Exact duplicates: texts that are identical once A-Z are lower-cased.

Partitions first exchange compressed fingerprints (see ``exchange``).  Only
texts whose fingerprint was met twice are then shuffled and compared byte by
byte, so unique texts never leave their task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bourse.llm import exchange
from bourse.llm.staging import boxed, staged

BITS = 48


def _fingerprints(texts: list[bytes]) -> np.ndarray:
    return np.fromiter((xxhash.xxh64_intdigest(t) >> (64 - BITS) for t in texts), np.int64, len(texts))


def _normal(batch: pa.Array) -> list[bytes]:
    return [(t.as_py() or "").encode().lower() for t in batch]


def suspects(docs: DataFrame) -> Column:
    """A column over ``text``: the SHA-256 of the normalised text and, if
    another row may have the same text, the normalised text itself."""
    spark = docs.sparkSession
    owners = exchange.owner_bits(spark)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = [_fingerprints(_normal(batch.column(0))) for batch in batches]
        values, counts = np.unique(np.concatenate([np.zeros(0, np.int64), *own]), return_counts=True)
        yield exchange.messages(0, values, counts > 1, BITS, owners)

    sent = docs.select(F.col("text").cast("string")).mapInArrow(send, exchange.MESSAGE)
    shared = spark.sparkContext.broadcast(exchange.repeated_values(sent, 1, BITS, owners)[0])

    @F.arrow_udf("struct<text_sha256: string, suspect: string>")
    def mark(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            normal = _normal(batch)
            again = exchange.marked(shared.value, _fingerprints(normal), BITS)
            yield pa.StructArray.from_arrays(
                [pa.array([hashlib.sha256(t).hexdigest() for t in normal], pa.string()),
                 pa.array([t.decode() if s else None for t, s in zip(normal, again)], pa.string())],
                names=["text_sha256", "suspect"])

    return mark(F.col("text").cast("string"))


def _split(rows: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Rows with a text of their own; rows that may share theirs, numbered; and
    per text of the latter how many rows hold it and which one stays."""
    several = staged(rows.where("found.suspect is not null").withColumn(
        "row", F.monotonically_increasing_id()), "exact")
    rank = F.coalesce("doc_id", F.lit(-(1 << 63)))
    groups = several.groupBy(F.col("found.suspect").alias("suspect")).agg(
        F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"),
        F.max_by("row", rank).alias("keep_row"))
    return rows.where("found.suspect is null"), several, groups


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` per
    row of ``docs``; of equal texts the row with the largest ``doc_id`` stays.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  A NULL
    text equals an empty one, a NULL id ranks below all others, and of rows
    that also share their id exactly one stays.
    """
    single, several, groups = _split(docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), suspects(docs).alias("found")))
    return single.select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"),
        F.lit(True).alias("kept"), "found.text_sha256").union(
        several.join(groups, F.col("found.suspect") == F.col("suspect")).select(
            "doc_id", "keep_id", "group_size", (F.col("row") == F.col("keep_row")).alias("kept"),
            "found.text_sha256"))


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """The rows that stay, with all columns of ``docs``."""
    single, several, groups = _split(boxed(docs).select(
        "doc", F.col("doc.doc_id").cast("long").alias("doc_id"), suspects(docs).alias("found")))
    stay = staged(groups.select(F.col("keep_row").alias("row")), "exact")
    return single.select("doc.*").union(several.join(stay, "row", "left_semi").select("doc.*"))
