"""The yearly figures of each stock as they were known at earlier moments.

A figure at a moment uses the messages sent before it.  Working this out anew
for every moment would read all bars again each time.  Here each calendar
month of a stock is summed up only at the moments at which one of its bars
changed, and a year only combines its months.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bourse.functions.columns import pct_change
from bourse.operators.feed import version_key

FIGURES = ["pct_change", "min_low", "max_high", "avg_volume", "days"]


def next_month(sent_at: str = "sent_at") -> Column:
    """The first day of the month after ``sent_at``, in UTC: the earliest month
    start at which the message was known."""
    day = F.date_from_unix_date(F.floor(F.unix_micros(sent_at) / 86_400_000_000).cast("int"))
    return F.add_months(F.trunc(day, "month"), 1)


def at_each_change(versions: DataFrame, item: list[str], group: list[str]) -> DataFrame:
    """For every moment at which something in a ``group`` changes, the versions
    that all its items have then, with that moment as ``as_of``.

    ``versions`` has one row per ``item`` and moment ``as_of`` from which it holds.
    A group has at most one moment per month.
    """
    until = F.lead("as_of").over(Window.partitionBy(*item).orderBy("as_of"))
    moments = F.collect_set("as_of").over(Window.partitionBy(*group))
    held = F.filter("_moments", lambda m: (m >= F.col("as_of")) & (F.col("_until").isNull() | (m < F.col("_until"))))
    return (versions.withColumn("_until", until).withColumn("_moments", moments)
            .withColumn("as_of", F.explode(held)).drop("_until", "_moments"))


def sum_up_months(bars: DataFrame, *moment: str) -> DataFrame:
    """What a year needs to know of each of its months: one row per ticker and
    ``month`` (and ``moment``) of daily bars."""
    dated = F.when(F.col("close").isNotNull(), F.col("date"))
    return bars.groupBy("ticker", "month", *moment).agg(
        F.min(dated).alias("first_date"), F.min_by("close", dated).alias("first_close"),
        F.max(dated).alias("last_date"), F.max_by("close", dated).alias("last_close"),
        F.min("low").alias("min_low"), F.max("high").alias("max_high"), F.max("volume").alias("peak_volume"),
        F.sum("volume").alias("volume"), F.count("volume").alias("volumes"), F.count("*").alias("days"))


def combine_months(months: DataFrame, *moment: str) -> DataFrame:
    """The yearly figures per ticker and ``year`` (and ``moment``)."""
    years = months.groupBy("ticker", "year", *moment).agg(
        F.min_by("first_close", "first_date").alias("first_close"), F.max_by("last_close", "last_date").alias("last_close"),
        F.min("min_low").alias("min_low"), F.max("max_high").alias("max_high"), F.max("peak_volume").alias("peak_volume"),
        F.try_divide(F.sum("volume"), F.sum("volumes")).alias("avg_volume"), F.sum("days").alias("days"))
    return years.withColumn("pct_change", pct_change("first_close", "last_close"))


def year_history(prices: DataFrame) -> DataFrame:
    """Per ticker and year, the yearly figures from each month start on at which
    they were new or had changed: ``ticker``, ``year``, ``as_of`` and ``FIGURES``.

    The figures at any month start are each stock-year's latest row up to it.
    Numbers within a relative 1e-9 are equal.
    """
    version = version_key()
    values = ["close", "low", "high", "volume"]
    bars = (prices.where(F.col("date").isNotNull()).groupBy("ticker", "date", next_month().alias("as_of"))
            .agg(*[F.max_by(c, version).alias(c) for c in values])
            .withColumn("month", F.trunc("date", "month")))
    months = sum_up_months(at_each_change(bars, ["ticker", "month", "date"], ["ticker", "month"]), "as_of")
    months = months.withColumn("year", F.year("month"))
    years = combine_months(at_each_change(months, ["ticker", "year", "month"], ["ticker", "year"]), "as_of")
    before = Window.partitionBy("ticker", "year").orderBy("as_of")

    def unchanged(c: str) -> Column:
        new, old = F.col(c), F.lag(c).over(before)
        near = F.abs(new - old) <= 1e-9 * F.greatest(F.abs(new), F.abs(old))
        return new.eqNullSafe(old) | F.coalesce(near, F.lit(False))

    same = reduce(and_, map(unchanged, FIGURES)) & F.lag("days").over(before).isNotNull()
    return years.withColumn("_same", same).where(~F.col("_same")).select("ticker", "year", "as_of", *FIGURES)


def as_of(history: DataFrame, moment: str) -> DataFrame:
    """The figures of all stock-years at a month start, as ``yyyy-mm-dd``."""
    known = history.where(F.col("as_of") <= F.lit(moment).cast("date"))
    return known.groupBy("ticker", "year").agg(*[F.max_by(c, "as_of").alias(c) for c in FIGURES])


# DuckDB statement stating the history by computing every moment anew.
def _sql() -> str:
    from bourse.operators.stats import _pct
    same = " AND ".join(
        f"({c} IS NOT DISTINCT FROM lag({c}) OVER w OR coalesce(abs({c} - lag({c}) OVER w)"
        f" <= 1e-9 * greatest(abs({c}), abs(lag({c}) OVER w)), false))" for c in FIGURES)
    return f"""WITH moments AS (
    SELECT CAST(unnest(generate_series(date_trunc('month', min(sent_at)) + INTERVAL 1 MONTH,
                                       date_trunc('month', max(sent_at)) + INTERVAL 1 MONTH,
                                       INTERVAL 1 MONTH)) AS DATE) AS as_of
    FROM daily_prices),
bars AS (
    SELECT as_of, ticker, date, arg_max(struct_pack(close, low, high, volume), (sent_at, msg_id)) AS b
    FROM moments JOIN daily_prices ON sent_at < CAST(as_of AS TIMESTAMPTZ)
    WHERE date IS NOT NULL GROUP BY ALL),
ends AS (
    SELECT as_of, ticker, CAST(year(date) AS INTEGER) AS year,
           arg_min(b.close, date) FILTER (WHERE b.close IS NOT NULL) AS first,
           arg_max(b.close, date) FILTER (WHERE b.close IS NOT NULL) AS last,
           min(b.low) AS min_low, max(b.high) AS max_high, avg(b.volume) AS avg_volume, count(*) AS days
    FROM bars GROUP BY ALL),
figures AS (SELECT *, {_pct('first', 'last')} AS pct_change FROM ends),
marked AS (
    SELECT *, lag(days) OVER w IS NOT NULL AND {same} AS same
    FROM figures WINDOW w AS (PARTITION BY ticker, year ORDER BY as_of))
SELECT ticker, year, as_of, {', '.join(FIGURES)} FROM marked WHERE NOT same"""


YEAR_HISTORY_SQL = _sql()
