"""Share lines that move together, found without comparing every pair.

Two lines are linked in a year if their daily returns correlate strongly.  The
search for such pairs hashes each line's returns: a random plane has two
correlated series on the same side most of the time, so lines that agree on a
whole row of planes are worth a comparison.  Each sixth of a year is hashed
for itself, since lines start and end at different dates.  Candidates are then
compared exactly: a pair may be missed, but none is invented.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from bourse.functions.columns import pct_change, trade_year
from bourse.operators.components import linked_groups
from bourse.session import new_output_dir
from bourse.sources.sinks import write_and_read

#: Lines are linked from this correlation on, over so many common dates.
CORRELATION, COMMON_DATES = 0.9, 100
#: Calendar days hashed together.  Any 140 days, which hold some 100 trading
#: days, contain one such part of the year in full.
PART_DAYS = 61
#: A line's hash covers a part with so many returns.
LEAST_RETURNS = 25
#: Each line is compared with so many that follow it in a bucket.
NEIGHBOURS = 3


def line_returns(bars: DataFrame) -> DataFrame:
    """Percent change of each line's close from its previous one.

    Of several bars for a ticker and date the greatest ``bar_id`` counts; then
    those without a close above 0 are left out.
    """
    closes = (bars.groupBy("ticker", "date").agg(F.max_by("close", "bar_id").alias("close"))
              .where((F.col("close") > 0) & ~F.isnan("close")))
    before = F.lag("close").over(Window.partitionBy("ticker").orderBy("date"))
    return (closes.select("ticker", "date", pct_change(before, "close").alias("change"))
            .where("change IS NOT NULL"))


def yearly_series(returns: DataFrame) -> DataFrame:
    """One row per year and ticker with its returns by day of the year, at most
    366.  Lines with too few returns for any link are left out."""
    day = F.struct((F.dayofyear("date") - 1).alias("day"), "change")
    return (returns.groupBy(trade_year("date").alias("year"), "ticker").agg(F.sort_array(F.collect_list(day)).alias("days"))
            .where(F.size("days") >= COMMON_DATES)
            .select("year", "ticker", F.col("days.day").alias("days"), F.col("days.change").alias("changes")))


def hash_width(lines: int) -> tuple[int, int]:
    """Planes per bucket and buckets per part of a year, for so many lines.

    More planes keep unrelated lines apart as their number grows; more buckets
    make up for the linked pairs that a plane divides.
    """
    planes = max(lines, 1).bit_length() + 4
    agree = 1 - np.arccos(CORRELATION) / np.pi
    return planes, int(np.ceil(2 / agree ** planes))


def _dense(batch: pa.RecordBatch, days: str, changes: str) -> np.ndarray:
    """Rows of 366 returns, NaN where there is none."""
    lists = batch.column(days)
    out = np.full((len(lists), 366), np.nan)
    row = np.repeat(np.arange(len(lists)), np.diff(lists.offsets.to_numpy()))
    out[row, lists.flatten().to_numpy()] = batch.column(changes).flatten().to_numpy()
    return out


def buckets(series: DataFrame, planes: int, tables: int, seed: int = 0) -> DataFrame:
    """``(year, bucket, ticker)``: the buckets of each line."""
    def put(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        random = np.random.default_rng(seed)
        sides = random.standard_normal((366, tables * planes))
        mix = random.integers(1, 1 << 62, planes, np.int64)
        for whole in batches:
            for at in range(0, whole.num_rows, 1024):
                batch = whole.slice(at, 1024)
                dense = _dense(batch, "days", "changes")
                for first in range(0, 366 - PART_DAYS + 1, PART_DAYS):
                    part = dense[:, first:first + PART_DAYS]
                    held = np.flatnonzero((~np.isnan(part)).sum(1) >= LEAST_RETURNS)
                    part = part[held]
                    part = np.nan_to_num(part - np.nanmean(part, 1, keepdims=True)) if len(held) else part
                    above = (part @ sides[first:first + PART_DAYS] > 0).reshape(len(held), tables, planes)
                    keys = (above * mix).sum(2) + (np.arange(tables) + first * tables) * 0x9E3779B97F4A7
                    again = pa.array(np.repeat(held, tables))
                    yield pa.record_batch([batch.column("year").take(again), pa.array(keys.reshape(-1)),
                                           batch.column("ticker").take(again)], names=["year", "bucket", "ticker"])

    return series.mapInArrow(put, "year int, bucket long, ticker string")


def neighbours(placed: DataFrame, following: int = NEIGHBOURS) -> DataFrame:
    """Pairs ``(year, a, b)`` of lines close to each other in the order of a
    bucket.

    A bucket of many lines gives a chain, not all its pairs, and is divided
    among tasks like the others; pairs across a division are left to other
    buckets.
    """
    ordered = placed.repartitionByRange("year", "bucket", "ticker").sortWithinPartitions("year", "bucket", "ticker")

    def pair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            year, bucket = (batch.column(i).to_numpy() for i in (0, 1))
            for k in range(1, following + 1):
                at = np.flatnonzero((bucket[k:] == bucket[:-k]) & (year[k:] == year[:-k]))
                yield pa.record_batch([batch.column(0).take(pa.array(at)), batch.column(2).take(pa.array(at)),
                                       batch.column(2).take(pa.array(at + k))], names=["year", "a", "b"])

    return ordered.mapInArrow(pair, "year int, a string, b string").distinct()


@F.arrow_udf(BooleanType())
def moves_with(days: pa.Array, changes: pa.Array, other_days: pa.Array, other_changes: pa.Array) -> pa.Array:
    """Whether two lines are linked by their returns on common dates."""
    out = []
    for at in range(0, len(days), 1024):
        x, y = (_dense(pa.record_batch([d.slice(at, 1024), c.slice(at, 1024)], names=["d", "c"]), "d", "c")
                for d, c in ((days, changes), (other_days, other_changes)))
        common = ~(np.isnan(x) | np.isnan(y))
        count = np.maximum(common.sum(1), 1)[:, None]
        x, y = (np.where(common, v, 0) for v in (x, y))
        x, y = (np.where(common, v - v.sum(1, keepdims=True) / count, 0) for v in (x, y))
        spread = np.sqrt((x * x).sum(1) * (y * y).sum(1))
        out.append((count[:, 0] >= COMMON_DATES) & (spread > 0) & ((x * y).sum(1) >= CORRELATION * spread))
    return pa.array(np.concatenate(out) if out else np.zeros(0, bool))


def comovement_groups(bars: DataFrame) -> DataFrame:
    """Per year, the lines in groups of two or more that links hold together:
    ``year``, ``ticker``, ``group_id`` (the group's smallest ticker) and ``size``.

    ``bars`` has ``bar_id``, ``ticker``, ``date`` and ``close``.
    """
    spark = bars.sparkSession

    def stored(df: DataFrame) -> DataFrame:
        return write_and_read(spark, df, new_output_dir(spark, "comovement"))

    series = stored(yearly_series(line_returns(bars)))
    # At most one row for each year of the calendar.
    most = series.groupBy("year").count().agg(F.max("count")).first()[0] or 0
    pairs = neighbours(buckets(series, *hash_width(most)))
    one, other = (series.toDF("year", name, f"{name}_days", f"{name}_changes") for name in ("a", "b"))
    links = pairs.join(one, ["year", "a"]).join(other, ["year", "b"]).where(
        moves_with("a_days", "a_changes", "b_days", "b_changes"))
    # Tickers of one year sort as they do alone.
    nodes = [F.concat_ws(" ", F.lpad(F.col("year").cast("string"), 6, "0"), name).alias(name) for name in ("a", "b")]
    groups = linked_groups(stored(links.select(*nodes)))
    sizes = groups.groupBy("group").agg(F.count("*").alias("size"))
    return groups.join(sizes, "group").select(
        F.substring_index("node", " ", 1).cast("int").alias("year"), F.expr("substr(node, 8)").alias("ticker"),
        F.expr("substr(`group`, 8)").alias("group_id"), "size")
