"""Tables that an operator writes on its way, in the cluster's shared folder."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bourse.session import new_output_dir
from bourse.sources.sinks import write_and_read


BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


@contextmanager
def small_batches(spark: SparkSession, rows: int = 2000) -> Iterator[None]:
    """Jobs run meanwhile send at most ``rows`` texts to Python at once.  Spark's
    own limit is made for numbers: with texts, a batch takes both the executor and
    its Python worker many times their usual memory."""
    before = spark.conf.get(BATCH_ROWS)
    spark.conf.set(BATCH_ROWS, min(rows, int(before)) if int(before) > 0 else rows)
    try:
        yield
    finally:
        spark.conf.set(BATCH_ROWS, before)


def staged(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once and read back: later steps all see the same rows,
    whichever executors are lost."""
    spark = df.sparkSession
    with small_batches(spark):
        return write_and_read(spark, df, new_output_dir(spark, name))


def boxed(docs: DataFrame) -> DataFrame:
    """``docs`` as one struct ``doc`` beside ``text``, so that an operator's own
    columns cannot clash with those of the input."""
    return docs.select(F.struct("*").alias("doc"), F.col("text").cast("string").alias("text"))
