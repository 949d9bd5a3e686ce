"""Yearly statistics per stock, their industry roll-ups and the sector score.

Everything derives from one ticker-year aggregate.  Its group keys are a
parameter so the same code serves the feed-built quotes (unique per
ticker-day) and the merged quote files (where a ticker-day may repeat).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bourse.functions.columns import pct_change, trade_year

TICKER_YEAR_COLUMNS = [
    "ticker", "name", "sector", "industry", "year", "first_date", "last_date",
    "first_close", "last_close", "pct_change", "min_low", "max_high",
    "avg_volume", "peak_volume", "sum_close", "sum_volume", "days",
]


def yearly_stats(quotes: DataFrame, keys: list[str], repeated_days: bool = False) -> DataFrame:
    """Per ``keys`` + calendar year: first and last close, change, range,
    volumes, sums and the number of rows.

    The first close is the close on the earliest date with a non-NULL close,
    the last close the one on the latest such date; the change between them
    is 0 for a single close and NULL when the first close is 0.  With
    ``repeated_days=True`` a date may hold several rows: the first close is
    then the smallest of that day's closes and the last close the greatest.
    That case first folds each day into one row so every aggregate stays
    hash-based and combinable before the shuffle.

    ``quotes`` may also be the result of this function for more keys, so that
    several tables can be made from one pass over the quotes.
    """
    if "first_close" in quotes.columns:
        return merge_years(quotes, keys)
    rows = quotes.withColumn("year", trade_year("date"))
    group = keys + ["year"]
    if repeated_days:
        rows = rows.groupBy(*group, "date").agg(
            F.min("close").alias("day_min_close"),
            F.max("close").alias("day_max_close"),
            F.min("low").alias("low"),
            F.max("high").alias("high"),
            F.sum("volume").alias("day_volume"),
            F.count("volume").alias("day_volumes"),
            F.max("volume").alias("peak"),
            F.sum("close").alias("day_close"),
            F.count(F.lit(1)).alias("rows"),
        )
        first_value, last_value = F.col("day_min_close"), F.col("day_max_close")
        sum_volume, n_volume = F.sum("day_volume"), F.sum("day_volumes")
        avg_volume = F.when(n_volume > 0, sum_volume / n_volume)
        peak, sum_close, days = F.max("peak"), F.sum("day_close"), F.sum("rows")
    else:
        first_value = last_value = F.col("close")
        n_volume, avg_volume, peak = F.count("volume"), F.avg("volume"), F.max("volume")
        sum_close, sum_volume, days = F.sum("close"), F.sum("volume"), F.count(F.lit(1))
    dated_close = F.when(first_value.isNotNull(), F.col("date"))
    stats = rows.groupBy(*group).agg(
        F.min(dated_close).alias("first_date"),
        F.max(F.when(last_value.isNotNull(), F.col("date"))).alias("last_date"),
        F.min_by(first_value, dated_close).alias("first_close"),
        F.max_by(last_value, F.when(last_value.isNotNull(), F.col("date"))).alias("last_close"),
        F.min("low").alias("min_low"),
        F.max("high").alias("max_high"),
        avg_volume.alias("avg_volume"),
        peak.alias("peak_volume"),
        sum_close.alias("sum_close"),
        sum_volume.alias("sum_volume"),
        n_volume.alias("volumes"),
        days.cast("long").alias("days"),
    )
    return stats.withColumn("pct_change", pct_change("first_close", "last_close"))


def merge_years(years: DataFrame, keys: list[str]) -> DataFrame:
    """``yearly_stats`` by ``keys`` from those by more keys.

    Merged years may start or end on the same date; the first close is then the
    smallest and the last close the greatest, as for repeated days.
    """
    def dated(date: str, close: str) -> F.Column:
        return F.when(F.col(date).isNotNull(), F.struct(date, close))

    merged = years.groupBy(*keys, "year").agg(
        F.min(dated("first_date", "first_close")).alias("_first"),
        F.max(dated("last_date", "last_close")).alias("_last"),
        F.min("min_low").alias("min_low"),
        F.max("max_high").alias("max_high"),
        F.max("peak_volume").alias("peak_volume"),
        *[F.sum(c).alias(c) for c in ("sum_close", "sum_volume", "volumes", "days")])
    return (merged.select("*", "_first.*", "_last.*").drop("_first", "_last")
            .withColumn("avg_volume", F.when(F.col("volumes") > 0, F.col("sum_volume") / F.col("volumes")))
            .withColumn("pct_change", pct_change("first_close", "last_close")))


def ticker_year_stats(quotes: DataFrame) -> DataFrame:
    """Per stock and year of the quotes table (one row per ticker-day).

    A ticker's labels come from its single listing, so they are carried as
    group keys rather than aggregated.
    """
    stats = yearly_stats(quotes, ["ticker", "name", "sector", "industry"])
    return stats.select(*TICKER_YEAR_COLUMNS)


INDUSTRY_KEYS = ["sector", "industry", "year"]


def industry_year_stats(ty: DataFrame, greatest_ticker: bool = False) -> DataFrame:
    """Per sector, industry and year, from the ticker-year table.

    Totals add the members' sums.  The industry change runs from the first
    close of the member that starts earliest to the last close of the member
    that ends latest (ties to the smallest ticker).  The top gainer has the
    greatest non-NULL change and the volume leader the greatest peak volume;
    ties go to the smallest ticker, or the greatest with
    ``greatest_ticker=True``.

    The totals and the winning values are one hash aggregation.  Only the
    members that hold a winning value (a few per group) are joined back and
    choose the ticker, so the string tie-break never sorts the whole table.
    """
    keys = INDUSTRY_KEYS
    totals = ty.groupBy(*keys).agg(
        F.sum("sum_close").alias("sum_close"),
        F.sum("sum_volume").alias("sum_volume"),
        F.sum("peak_volume").alias("sum_peak_volume"),
        F.max("pct_change").alias("gainer_pct"),
        F.max("peak_volume").alias("volume_peak"),
        F.min("first_date").alias("_first_date"),
        F.max("last_date").alias("_last_date"),
        F.count(F.lit(1)).alias("tickers"),
    )
    bests = totals.select(*keys, "gainer_pct", "volume_peak", "_first_date", "_last_date")
    is_gainer = F.col("pct_change") == F.col("gainer_pct")
    is_volume = F.col("peak_volume") == F.col("volume_peak")
    starts = F.col("first_date") == F.col("_first_date")
    ends = F.col("last_date") == F.col("_last_date")
    candidates = ty.join(bests, keys).where(is_gainer | is_volume | starts | ends)
    pick = F.max if greatest_ticker else F.min
    leaders = candidates.groupBy(*keys).agg(
        pick(F.when(is_gainer, F.col("ticker"))).alias("gainer_ticker"),
        pick(F.when(is_volume, F.col("ticker"))).alias("volume_ticker"),
        F.min_by("first_close", F.when(starts, F.col("ticker"))).alias("_first"),
        F.min_by("last_close", F.when(ends, F.col("ticker"))).alias("_last"),
    )
    out = totals.join(leaders, keys, "left")
    return out.select(
        *keys, "sum_close", "sum_volume", "sum_peak_volume",
        pct_change("_first", "_last").alias("industry_change"),
        "gainer_ticker", "gainer_pct", "volume_ticker", "volume_peak", "tickers")


def industry_latest_totals(iy: DataFrame) -> DataFrame:
    """Per sector and industry: sum_close of the industry's own latest year."""
    return iy.groupBy("sector", "industry").agg(
        F.max_by("sum_close", "year").alias("latest_sum_close"))


def sector_scores(iy: DataFrame) -> DataFrame:
    """Per sector: the greatest latest-year close total among its industries,
    and that industry (ties to the smallest label)."""
    latest = industry_latest_totals(iy)
    best = F.when(F.col("latest_sum_close").isNotNull(),
                  F.struct(-F.col("latest_sum_close"), F.col("industry")))
    return latest.groupBy("sector").agg(
        F.max("latest_sum_close").alias("score"),
        F.min_by("industry", best).alias("best_industry"))


def sector_ranking(iy: DataFrame) -> DataFrame:
    """Sectors ranked by score, highest first; equal scores by sector name.

    The ranking window spans all sectors, one row each: sector labels are a
    small vocabulary, so this single ordered partition stays tiny.
    """
    from pyspark.sql import Window
    scores = sector_scores(iy)
    order = Window.orderBy(F.col("score").desc_nulls_last(), F.col("sector").asc())
    return scores.select("sector", "score", F.row_number().over(order).alias("rank"),
                         "best_industry")


def industry_best_year_change(iy: DataFrame) -> DataFrame:
    """Per sector and industry: the greatest yearly industry change and its
    year (ties to the earliest year)."""
    best = F.when(F.col("industry_change").isNotNull(),
                  F.struct(-F.col("industry_change"), F.col("year")))
    return iy.groupBy("sector", "industry").agg(
        F.max("industry_change").alias("best_change"),
        F.min_by("year", best).alias("best_year"))


# DuckDB statements stating what the statistics return.

def _pct(first: str, last: str) -> str:
    return (f"CASE WHEN {first} IS NULL OR {last} IS NULL OR {first} = 0 THEN NULL"
            f" ELSE ({last} - {first}) / {first} * 100 END")


TICKER_YEARS_CTE = f"""ty0 AS (
    SELECT ticker, name, sector, industry, CAST(year(date) AS INTEGER) AS year,
           min(date) FILTER (WHERE close IS NOT NULL) AS first_date,
           max(date) FILTER (WHERE close IS NOT NULL) AS last_date,
           arg_min(close, date) FILTER (WHERE close IS NOT NULL) AS first_close,
           arg_max(close, date) FILTER (WHERE close IS NOT NULL) AS last_close,
           min(low) AS min_low, max(high) AS max_high, avg(volume) AS avg_volume,
           max(volume) AS peak_volume, sum(close) AS sum_close, sum(volume) AS sum_volume,
           count(*) AS days
    FROM quotes GROUP BY ALL),
ticker_years AS (
    SELECT ticker, name, sector, industry, year, first_date, last_date, first_close, last_close,
           {_pct('first_close', 'last_close')} AS pct_change,
           min_low, max_high, avg_volume, peak_volume, sum_close, sum_volume, days
    FROM ty0)"""


def _leader(value: str, greatest: bool = False) -> str:
    if greatest:
        return (f"arg_max(ticker, ({value}, ticker)) FILTER (WHERE {value} IS NOT NULL)")
    return f"arg_min(ticker, (-{value}, ticker)) FILTER (WHERE {value} IS NOT NULL)"


def industry_years_cte(greatest: bool = False) -> str:
    return f"""iy0 AS (
    SELECT sector, industry, year, sum(sum_close) AS sum_close, sum(sum_volume) AS sum_volume,
           sum(peak_volume) AS sum_peak_volume,
           arg_min(first_close, (first_date, ticker)) FILTER (WHERE first_date IS NOT NULL) AS f,
           arg_min(last_close, (-epoch_ms(last_date), ticker)) FILTER (WHERE last_date IS NOT NULL) AS l,
           {_leader('pct_change', greatest)} AS gainer_ticker, max(pct_change) AS gainer_pct,
           {_leader('peak_volume', greatest)} AS volume_ticker, max(peak_volume) AS volume_peak,
           count(*) AS tickers
    FROM ticker_years GROUP BY ALL),
industry_years AS (
    SELECT sector, industry, year, sum_close, sum_volume, sum_peak_volume,
           {_pct('f', 'l')} AS industry_change,
           gainer_ticker, gainer_pct, volume_ticker, volume_peak, tickers
    FROM iy0)"""


INDUSTRY_YEARS_CTE = industry_years_cte()

SECTOR_RANKING_CTE = """latest AS (
    SELECT sector, industry, arg_max_null(sum_close, year) AS latest_sum_close
    FROM industry_years GROUP BY ALL),
scores AS (
    SELECT sector, max(latest_sum_close) AS score,
           arg_min(industry, (-latest_sum_close, industry))
               FILTER (WHERE latest_sum_close IS NOT NULL) AS best_industry
    FROM latest GROUP BY ALL),
sector_ranking AS (
    SELECT sector, score,
           CAST(row_number() OVER (ORDER BY score DESC NULLS LAST, sector) AS INTEGER) AS rank,
           best_industry
    FROM scores)"""


def statement(*ctes: str, select: str) -> str:
    """A DuckDB statement over the quotes table and the given CTEs."""
    from bourse.operators.quotes import BASE_CTES
    return "WITH " + ",\n".join((BASE_CTES,) + ctes) + "\n" + select


TICKER_YEAR_STATS_SQL = statement(TICKER_YEARS_CTE, select=f"""SELECT {', '.join(TICKER_YEAR_COLUMNS)}
FROM ticker_years""")

INDUSTRY_YEAR_STATS_SQL = statement(TICKER_YEARS_CTE, INDUSTRY_YEARS_CTE,
                                    select="SELECT * FROM industry_years")

SECTOR_RANKING_SQL = statement(TICKER_YEARS_CTE, INDUSTRY_YEARS_CTE, SECTOR_RANKING_CTE,
                               select="SELECT * FROM sector_ranking")

INDUSTRY_BEST_YEAR_CHANGE_SQL = statement(TICKER_YEARS_CTE, INDUSTRY_YEARS_CTE, select="""SELECT sector, industry,
       max(industry_change) AS best_change,
       arg_min(year, (-industry_change, year)) FILTER (WHERE industry_change IS NOT NULL) AS best_year
FROM industry_years GROUP BY ALL""")
