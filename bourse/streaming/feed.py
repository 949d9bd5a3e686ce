"""Structured Streaming jobs over the arriving feed of daily bars.

Messages arrive in any order and batch sizes, corrections may come more
than a year after the trade date, and copies may be re-delivered at any
time.  So no watermark drops anything, and no message history is
kept in a state store either: each micro-batch is folded by itself to the
current bar per ticker-day, and the message version (``sent_at``, then
``msg_id``) decides between batches.  Copies and older messages never raise
the version, so they change nothing.  Only the routing of late messages keeps
state, the ids that it has seen.

Outputs are batch-partitioned tables: every micro-batch writes the rows it
changed into its own ``batch_id=N`` partition with dynamic partition
overwrite.  A retried batch replaces exactly its own partition, so a
restart from the checkpoint neither loses nor repeats rows.  Readers take
the latest row per key (``read_latest``); ``write_snapshot`` compacts a log
so later reads combine one snapshot with the newer batches only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from bourse import schemas
from bourse.functions.columns import trade_year
from bourse.operators import feed, history, listings as listing_ops, quotes as quote_ops

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
BAR_COLUMNS = ["close", "low", "high", "volume", "open", "sent_at", "msg_id"]


def feed_stream(spark: SparkSession, landing_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """The feed as a stream of Parquet files landing in ``landing_dir``."""
    reader = spark.readStream.schema(schemas.DAILY_PRICES)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing_dir)


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep large state on disk (RocksDB) unless the application chose a
    state store explicitly."""
    key = "spark.sql.streaming.stateStore.providerClass"
    if not spark.sparkContext.getConf().contains(key):
        spark.conf.set(key, ROCKSDB)


def write_batch(df: DataFrame, table_dir: str, batch_id: int,
                partition_by: list[str] | None = None) -> None:
    """Replace partition ``batch_id`` of ``table_dir`` with ``df``.

    ``partition_by`` adds leading partition columns (such as the trade
    year) so readers that need a few keys prune the rest of the log.
    """
    (df.withColumn("batch_id", F.lit(batch_id).cast("long"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*(partition_by or []), "batch_id").parquet(table_dir))


def latest_rows(df: DataFrame, keys: list[str], order: F.Column | None = None) -> DataFrame:
    """Latest row per key of batch-partitioned rows (by ``order``, or by
    batch id when not given).

    A batch has one row per key, so there is little to fold before the shuffle
    and a task would only hold all the rows it reads.  ``row_number() = 1`` would
    sort them there too; the first row is therefore the one with none before it.
    """
    order = F.col("batch_id") if order is None else order
    columns = [c for c in df.columns if c not in keys and c != "batch_id"]
    newer = F.lag(F.lit(True)).over(Window.partitionBy(*keys).orderBy(order.desc()))
    return df.withColumn("_newer", newer).where(F.col("_newer").isNull()).select(*keys, *columns)


def read_latest(spark: SparkSession, table_dir: str, keys: list[str],
                order: F.Column | None = None) -> DataFrame:
    return latest_rows(spark.read.parquet(table_dir), keys, order)


def write_snapshot(spark: SparkSession, table_dir: str, keys: list[str], snapshot_dir: str,
                   order: F.Column | None = None) -> int:
    """Compact a batch-partitioned table: write its latest row per key, as
    of the newest batch present, to ``snapshot_dir`` (a new folder) and
    return that batch id.  Readers then combine the snapshot with newer
    batches only (``read_with_snapshot``), so read cost stops growing with
    the number of micro-batches.  Older batch folders are left in place.
    """
    log = spark.read.parquet(table_dir)
    upto = log.agg(F.max("batch_id")).first()[0]
    latest = latest_rows(log.where(F.col("batch_id") <= upto), keys, order)
    latest.withColumn("batch_id", F.lit(upto).cast("long")).write.parquet(snapshot_dir)
    return upto


def read_with_snapshot(spark: SparkSession, snapshot_dir: str, upto: int, table_dir: str,
                       keys: list[str], order: F.Column | None = None) -> DataFrame:
    """Latest row per key from a snapshot plus the batches written after it;
    the batch filter prunes the older partitions of the log."""
    snapshot = spark.read.parquet(snapshot_dir)
    newer = spark.read.parquet(table_dir).where(F.col("batch_id") > upto)
    return latest_rows(snapshot.unionByName(newer.select(*snapshot.columns)), keys, order)


def log_bars(batch: DataFrame, bars_dir: str, batch_id: int) -> tuple[DataFrame, DataFrame]:
    """Add a batch's bars to a log by trade month.  Returns the log and, of it,
    what the batch has added."""
    bars = feed.current_bars(batch, BAR_COLUMNS).withColumn("month", F.trunc("date", "month"))
    # Gathered by month first, or every task would write a file for every month.
    write_batch(bars.hint("rebalance", F.col("month")), bars_dir, batch_id, ["month"])
    log = read_log(bars, bars_dir)
    return log, log.where(F.col("batch_id") == batch_id)


def read_log(like: DataFrame, table_dir: str) -> DataFrame:
    """The rows of all batches at ``table_dir``, none if it is still empty."""
    return like.sparkSession.read.schema(like.schema.add("batch_id", "long")).parquet(table_dir)


def _start(stream: DataFrame, handler, checkpoint: str, name: str,
           available_now: bool) -> StreamingQuery:
    writer = (stream.writeStream.queryName(name)
              .option("checkpointLocation", checkpoint).foreachBatch(handler))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="10 seconds")
    return writer.start()


def start_current_bars(stream: DataFrame, table_dir: str, checkpoint: str,
                       available_now: bool = True) -> StreamingQuery:
    """Maintain the current-bars table at ``table_dir``."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(feed.current_bars(batch, BAR_COLUMNS), table_dir, batch_id)

    return _start(stream, handle, checkpoint, "current_bars", available_now)


def read_current_bars(spark: SparkSession, table_dir: str) -> DataFrame:
    return read_latest(spark, table_dir, ["ticker", "date"], feed.version_key())


def start_prepare_quotes(stream: DataFrame, listings: DataFrame, table_dir: str,
                         checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Maintain the quotes table: each arriving bar is joined to its cleaned
    listing (a static table) and upserted."""
    labels = listing_ops.clean_listings(listings).select("ticker", *quote_ops.LABELS)

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = feed.current_bars(batch, BAR_COLUMNS).join(labels, "ticker", "left").select(
            "ticker", *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in quote_ops.LABELS],
            *quote_ops.QUOTE_VALUES, "date", "sent_at", "msg_id")
        write_batch(rows, table_dir, batch_id)

    return _start(stream, handle, checkpoint, "quotes", available_now)


def read_quotes(spark: SparkSession, table_dir: str) -> DataFrame:
    latest = read_latest(spark, table_dir, ["ticker", "date"], feed.version_key())
    return latest.select(*schemas.QUOTE_COLUMNS)


def start_ticker_year_stats(stream: DataFrame, bars_dir: str, stats_dir: str, checkpoint: str,
                            available_now: bool = True) -> StreamingQuery:
    """Maintain per stock-year statistics over current bars.

    Each batch adds its bars to a log, sums up again the stock-months that they
    touch, and combines the months of the touched stock-years.  So a correction
    replaces the earlier bar's contribution instead of adding to it, and a batch
    reads only the months it touches.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        log, added = log_bars(batch, bars_dir, batch_id)
        # Joining on the partition column lets dynamic partition pruning
        # skip the log's other months.
        touched = log.join(added.select("ticker", "month").distinct(), ["ticker", "month"], "left_semi")
        # With the month among the keys, one shuffle serves the join, the bars and the sums.
        months = history.sum_up_months(latest_rows(touched, ["ticker", "month", "date"], feed.version_key()))
        months = months.withColumn("year", trade_year("month"))
        months_dir = f"{stats_dir}/months"
        write_batch(months, months_dir, batch_id, ["year"])
        log = read_log(months, months_dir)
        years = log.where(F.col("batch_id") == batch_id).select("ticker", "year").distinct()
        known = latest_rows(log.join(years, ["ticker", "year"], "left_semi"), ["ticker", "year", "month"])
        write_batch(history.combine_months(known).select(*STREAM_STATS_COLUMNS), f"{stats_dir}/years", batch_id)

    return _start(stream, handle, checkpoint, "ticker_year_stats", available_now)


STREAM_STATS_COLUMNS = ["ticker", "year", "first_close", "last_close", "pct_change", "min_low",
                        "max_high", "avg_volume", "peak_volume"]


def read_ticker_year_stats(spark: SparkSession, stats_dir: str) -> DataFrame:
    return read_latest(spark, f"{stats_dir}/years", ["ticker", "year"]).select(*STREAM_STATS_COLUMNS)


def start_daily_breadth(stream: DataFrame, bars_dir: str, breadth_dir: str, checkpoint: str,
                        available_now: bool = True) -> StreamingQuery:
    """Maintain market breadth per trade date over current bars; each batch
    reads and counts again only the dates its bars fall on."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        log, added = log_bars(batch, bars_dir, batch_id)
        # One row per trade date, so it is broadcast and the log is not shuffled.
        dates = F.broadcast(added.select("month", "date").distinct())
        touched = log.join(dates, ["month", "date"], "left_semi")
        write_batch(daily_breadth(latest_rows(touched, ["ticker", "date"], feed.version_key())), breadth_dir, batch_id)

    return _start(stream, handle, checkpoint, "daily_breadth", available_now)


def daily_breadth(bars: DataFrame) -> DataFrame:
    """Per trade date: bars, advancers (close above open), decliners and
    total volume."""
    return bars.groupBy("date").agg(
        F.count(F.lit(1)).alias("tickers"),
        F.count(F.when(F.col("close") > F.col("open"), 1)).alias("advancers"),
        F.count(F.when(F.col("close") < F.col("open"), 1)).alias("decliners"),
        F.sum("volume").alias("sum_volume"))


def read_daily_breadth(spark: SparkSession, breadth_dir: str) -> DataFrame:
    return read_latest(spark, breadth_dir, ["date"]).select(
        "date", "tickers", "advancers", "decliners", "sum_volume")


def start_late_quarantine(stream: DataFrame, table_dir: str, checkpoint: str,
                          lateness: int = 3, available_now: bool = True) -> StreamingQuery:
    """Route each distinct message to ``route=late`` (undated, or sent more
    than ``lateness`` days after its trade date began) or ``route=on_time``.

    Copies are dropped by a stateful de-duplication on ``msg_id``; routing
    reads only the message itself, so arrival order never matters.
    """
    use_rocksdb_state(stream.sparkSession)
    routed = (stream.dropDuplicates(["msg_id"])
              .select("msg_id", "ticker", "date", "sent_at",
                      F.when(feed.is_late(lateness), F.lit("late")).otherwise(F.lit("on_time"))
                      .alias("route")))

    def handle(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch_id", F.lit(batch_id).cast("long"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("route", "batch_id").parquet(table_dir))

    writer = (routed.writeStream.outputMode("append").queryName("late_quarantine")
              .option("checkpointLocation", checkpoint).foreachBatch(handle))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="10 seconds")
    return writer.start()


def read_routed(spark: SparkSession, table_dir: str) -> DataFrame:
    return spark.read.parquet(table_dir).select("msg_id", "ticker", "date", "sent_at", "route")


def start_feed_arrivals(stream: DataFrame, table_dir: str, checkpoint: str,
                        lateness: int = 3, available_now: bool = True) -> StreamingQuery:
    """Write each batch's copies per hour of publication and message; the hourly
    monitor adds them up (``hourly_arrivals``)."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.groupBy(feed.hour_start_utc("sent_at").alias("hour_start"), "msg_id").agg(
            F.count(F.lit(1)).alias("copies"), F.max("ticker").alias("ticker"),
            F.max(feed.is_late(lateness).cast("int")).alias("late")), table_dir, batch_id)

    return _start(stream, handle, checkpoint, "feed_arrivals", available_now)


def hourly_arrivals(spark: SparkSession, table_dir: str) -> DataFrame:
    per_message = spark.read.parquet(table_dir).groupBy("hour_start", "msg_id").agg(
        F.sum("copies").alias("copies"), F.max("ticker").alias("ticker"), F.max("late").alias("late"))
    return per_message.groupBy("hour_start").agg(
        F.sum("copies").cast("long").alias("rows"),
        F.count(F.lit(1)).alias("messages"),
        (F.sum("copies") - F.count(F.lit(1))).cast("long").alias("redelivered"),
        F.sum("late").cast("long").alias("late"),
        F.count_distinct("ticker").alias("tickers"))
