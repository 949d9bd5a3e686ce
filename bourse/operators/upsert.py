"""Keeping the quotes table current by merging batches of feed messages.

The table is partitioned by trade month and each row keeps the version
(``sent_at``, ``msg_id``) of the message it came from.  A merge reads only
the months the batch touches, keeps the later version per ticker-day, and
replaces exactly those months.  Rows are never deleted; merging the same
batch again, or a batch of copies, leaves every row as it was.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bourse.operators import feed
from bourse.operators.quotes import LABELS, QUOTE_VALUES, label_bars

VERSIONED_COLUMNS = ["ticker", "date", *LABELS, *QUOTE_VALUES, "sent_at", "msg_id"]


def versioned_quotes(listings: DataFrame, prices: DataFrame) -> DataFrame:
    """Quotes with the version of their current message."""
    bars = feed.current_bars(prices, QUOTE_VALUES + ["sent_at", "msg_id"])
    return label_bars(bars, listings).select(*VERSIONED_COLUMNS)


def _with_month(df: DataFrame) -> DataFrame:
    return df.withColumn("month", F.trunc("date", "month"))


def _by_month(quotes: DataFrame) -> DataFrame:
    """Quotes to be written by month.  They are gathered by month first, or every
    task would write a file for every month; large months are still split."""
    return _with_month(quotes).hint("rebalance", F.col("month"))


def merge_versions(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Per ticker-day, the row with the later version."""
    both = existing.select(*VERSIONED_COLUMNS).unionByName(incoming.select(*VERSIONED_COLUMNS))
    row = F.struct(*[c for c in VERSIONED_COLUMNS if c not in ("ticker", "date")])
    latest = both.groupBy("ticker", "date").agg(F.max_by(row, feed.version_key()).alias("row"))
    return latest.select("ticker", "date", "row.*")


def write_quotes_table(spark: SparkSession, listings: DataFrame, prices: DataFrame,
                       table_dir: str) -> None:
    """Full rebuild of the versioned quotes table."""
    (_by_month(versioned_quotes(listings, prices)).write.mode("overwrite")
     .partitionBy("month").parquet(table_dir))


def read_quotes_table(spark: SparkSession, table_dir: str) -> DataFrame:
    return spark.read.parquet(table_dir).select(*VERSIONED_COLUMNS)


def merge_batch(spark: SparkSession, table_dir: str, listings: DataFrame, batch: DataFrame,
                staging_dir: str) -> None:
    """Merge a batch of feed messages into the table at ``table_dir``.

    The merged months are first written to a new folder below ``staging_dir``,
    then swapped into the table with dynamic partition overwrite, which
    replaces whole month folders one after the other.  If the job dies during
    the swap, the table may lack a month.  Rerun it with the same
    ``staging_dir``: every finished copy there takes part in the merge again,
    and later versions still win.
    """
    incoming = versioned_quotes(listings, batch)
    for path in finished_copies(spark, staging_dir):
        incoming = incoming.union(spark.read.parquet(path).select(*VERSIONED_COLUMNS))
    incoming = _with_month(incoming)
    # One row per calendar month, so it is broadcast: the table is filtered where
    # it is read instead of being shuffled by month.
    months = F.broadcast(incoming.select("month").distinct())
    current = spark.read.parquet(table_dir).join(months, "month", "left_semi")
    merged = _by_month(merge_versions(current, incoming))
    copy = f"{staging_dir}/{uuid.uuid4().hex}"
    merged.write.mode("errorifexists").partitionBy("month").parquet(copy)
    (spark.read.parquet(copy).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("month").parquet(table_dir))


def finished_copies(spark: SparkSession, staging_dir: str) -> list[str]:
    """Folders below ``staging_dir`` that a writer has completed."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    marker = hadoop.Path(f"{staging_dir}/*/_SUCCESS")
    files = marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [f.getPath().getParent().toString() for f in files.globStatus(marker) or []]
