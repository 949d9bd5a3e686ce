"""Time-series views of each stock's quotes.

Windows here are partitioned by ticker (or ticker and year) and ordered by
date.  The quotes table holds at most one row per ticker and trading day,
so a partition is bounded by the calendar span, not by the feed volume:
even the busiest ticker, whose raw messages are a tenth of the feed, has
one current bar per day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bourse.functions.columns import pct_change, trade_year


def _by_ticker(*extra: str):
    return Window.partitionBy("ticker", *extra).orderBy("date")


def daily_returns(quotes: DataFrame) -> DataFrame:
    """Per quote with a close: the previous close of the same stock (across
    year ends) and the percent change from it."""
    rows = quotes.where(F.col("close").isNotNull())
    w = _by_ticker()
    prev_close = F.lag("close").over(w)
    return rows.select(
        "ticker", "date", "close",
        F.lag("date").over(w).alias("prev_date"),
        prev_close.alias("prev_close"),
        pct_change(prev_close, F.col("close")).alias("daily_return"))


def sector_daily_index(quotes: DataFrame) -> DataFrame:
    """Equal-weight index per sector and date, chained from 100.

    Each date multiplies the level by one plus the mean return of the
    sector's stocks, each return running from the stock's previous quote with
    a close above 0.  A date without returns leaves the level as it is.  The
    chain runs over one row per sector and date.
    """
    rows = quotes.where(F.col("close") > 0)
    before = F.lag("close").over(_by_ticker())
    days = (rows.select("sector", "date", pct_change(before, F.col("close")).alias("change"))
            .groupBy("sector", "date")
            .agg(F.count(F.lit(1)).alias("stocks"), F.avg("change").alias("mean_return")))
    growth = F.coalesce(1 + F.col("mean_return") / 100, F.lit(1.0))
    so_far = (Window.partitionBy("sector").orderBy("date")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return days.withColumn("level", 100 * F.product(growth).over(so_far))


def monthly_ticker_bars(quotes: DataFrame) -> DataFrame:
    """One bar per stock and calendar month."""
    has_close = F.col("close").isNotNull()
    return (quotes.withColumn("month", F.trunc("date", "month"))
            .groupBy("ticker", "month").agg(
                F.min_by("close", F.when(has_close, F.col("date"))).alias("first_close"),
                F.max_by("close", F.when(has_close, F.col("date"))).alias("last_close"),
                F.min("low").alias("min_low"),
                F.max("high").alias("max_high"),
                F.sum("volume").alias("sum_volume"),
                F.count(F.lit(1)).alias("days")))


def rolling_average_close(quotes: DataFrame, size: int = 20) -> DataFrame:
    """Mean close over each quote and up to ``size - 1`` preceding quotes."""
    w = _by_ticker().rowsBetween(-(size - 1), 0)
    return (quotes.where(F.col("close").isNotNull())
            .select("ticker", "date", F.avg("close").over(w).alias(f"avg_close_{size}"),
                    F.count("close").over(w).cast("int").alias("window_size")))


def volume_spike_days(quotes: DataFrame, lookback: int = 20, factor: float = 5.0) -> DataFrame:
    """Quotes whose volume is at least ``factor`` times the mean of the
    ``lookback`` quotes before them."""
    w = _by_ticker().rowsBetween(-lookback, -1)
    rows = (quotes.where(F.col("volume").isNotNull())
            .select("ticker", "date", "volume",
                    F.avg("volume").over(w).alias("base_volume"),
                    F.count("volume").over(w).alias("_n")))
    return (rows.where((F.col("_n") == lookback) & (F.col("base_volume") > 0)
                       & (F.col("volume") >= F.lit(factor) * F.col("base_volume")))
            .select("ticker", "date", "volume", "base_volume",
                    (F.col("volume") / F.col("base_volume")).alias("ratio")))


#: Quotes before and after an event that a study covers.
BEFORE_EVENT, AFTER_EVENT = 10, 20


def event_study(returns: DataFrame, events: DataFrame) -> DataFrame:
    """How stocks move against the market around ``events`` (``ticker``, ``date``).

    ``returns`` is the result of ``daily_returns``.  A return is abnormal by what
    it exceeds the mean return of its date.  One row per ``offset``, in quotes from
    the event: ``events`` with a return there, their ``mean_abnormal``, the
    ``gainers`` among them, and ``cumulative``, the means added up from the first
    offset.  Overlapping events of a stock count in full.
    """
    market = returns.groupBy("date").agg(F.avg("daily_return").alias("_market"))
    own = Window.partitionBy("ticker").orderBy("date")
    # Each quote meets the events close to it, mostly none.
    near = F.collect_list(F.when(F.col("_event"), F.col("_place"))).over(own.rowsBetween(-AFTER_EVENT, BEFORE_EVENT))
    rows = (returns.join(market, "date")
            .join(events.select("ticker", "date", F.lit(True).alias("_event")), ["ticker", "date"], "left")
            .select("ticker", "date", "_event", (F.col("daily_return") - F.col("_market")).alias("abnormal"),
                    F.row_number().over(own).alias("_place"))
            .withColumn("_near", near).where("abnormal IS NOT NULL")
            .select("abnormal", "_place", F.explode("_near").alias("_of")))
    found = rows.groupBy((F.col("_place") - F.col("_of")).alias("offset")).agg(
        F.count("*").alias("events"), F.avg("abnormal").alias("mean_abnormal"),
        F.count_if(F.col("abnormal") > 1e-9).alias("gainers"))
    offsets = returns.sparkSession.range(-BEFORE_EVENT, AFTER_EVENT + 1).select(F.col("id").cast("int").alias("offset"))
    # One row per offset.
    so_far = Window.orderBy("offset").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    none = F.lit(0).cast("long")
    return offsets.join(found, "offset", "left").select(
        "offset", F.coalesce("events", none).alias("events"), "mean_abnormal", F.coalesce("gainers", none).alias("gainers"),
        F.sum(F.coalesce("mean_abnormal", F.lit(0.0))).over(so_far).alias("cumulative"))


def ticker_year_volatility(returns: DataFrame) -> DataFrame:
    """Sample standard deviation of daily returns per stock and year."""
    rows = returns.where(F.col("daily_return").isNotNull())
    return (rows.groupBy("ticker", trade_year("date").alias("year"))
            .agg(F.count(F.lit(1)).alias("returns"),
                 F.stddev_samp("daily_return").alias("volatility")))


def ticker_year_drawdown(quotes: DataFrame) -> DataFrame:
    """Largest percent fall of the close from an earlier peak within each
    stock-year, and the earliest date reaching it."""
    rows = quotes.where(F.col("close") > 0).withColumn("year", trade_year("date"))
    peak = F.max("close").over(_by_ticker("year").rowsBetween(Window.unboundedPreceding, 0))
    rows = rows.withColumn("drawdown", (peak - F.col("close")) / peak * F.lit(100.0))
    return rows.groupBy("ticker", "year").agg(
        F.max("drawdown").alias("max_drawdown"),
        F.min_by("date", F.struct(-F.col("drawdown"), F.col("date"))).alias("trough_date"))


def rising_streaks(quotes: DataFrame) -> DataFrame:
    """Longest run of consecutive quotes each closing above the previous one,
    per stock-year, and the last date of the earliest such run."""
    rows = quotes.where(F.col("close").isNotNull()).withColumn("year", trade_year("date"))
    w = _by_ticker("year")
    rises = F.coalesce(F.col("close") > F.lag("close").over(w), F.lit(False))
    rows = rows.withColumn("_rise", rises)
    run_id = F.sum(F.when(~F.col("_rise"), 1).otherwise(0)).over(
        w.rowsBetween(Window.unboundedPreceding, 0))
    runs = (rows.withColumn("_run", run_id)
            .groupBy("ticker", "year", "_run").agg(
                F.sum(F.col("_rise").cast("int")).alias("_length"),
                F.max(F.when(F.col("_rise"), F.col("date"))).alias("_end")))
    longest = F.when(F.col("_length") > 0, F.struct(-F.col("_length"), F.col("_run")))
    return runs.groupBy("ticker", "year").agg(
        F.coalesce(F.max("_length"), F.lit(0)).cast("int").alias("longest_run"),
        F.min_by("_end", longest).alias("run_end"))


def ticker_lifetime_summary(quotes: DataFrame) -> DataFrame:
    """Per stock over its whole history: first and last date and close,
    total change, distinct calendar years and number of quotes."""
    rows = quotes.where(F.col("close").isNotNull())
    out = rows.groupBy("ticker", "name").agg(
        F.min("date").alias("first_date"), F.max("date").alias("last_date"),
        F.min_by("close", "date").alias("first_close"),
        F.max_by("close", "date").alias("last_close"),
        # A stock's years are bounded by the calendar span.
        F.size(F.collect_set(trade_year("date"))).cast("long").alias("years"),
        F.count(F.lit(1)).alias("quotes"))
    return out.select("ticker", "name", "first_date", "last_date", "first_close", "last_close",
                      pct_change("first_close", "last_close").alias("total_change"),
                      "years", "quotes")


def trading_gaps(quotes: DataFrame, days: int = 7) -> DataFrame:
    """Consecutive quote dates of a stock more than ``days`` apart."""
    w = _by_ticker()
    nxt = F.lead("date").over(w)
    rows = quotes.select("ticker", F.col("date").alias("gap_start"), nxt.alias("gap_end"))
    gap = F.datediff("gap_end", "gap_start")
    return (rows.where(gap > days)
            .select("ticker", "gap_start", "gap_end", gap.cast("int").alias("gap_days")))


def ticker_market_beta(returns: DataFrame) -> DataFrame:
    """Per stock and year: how its daily returns move with the market.

    The market return of a day is the mean daily return of all stocks
    quoted that day (one row per calendar day, so the join side is bounded
    by the calendar).  correlation is Pearson's r against it; beta is the
    sample covariance over the market's sample variance.  Both are NULL
    where a side does not vary, as for a halted stock.  Linear in the
    data: no pair of stocks is ever formed.
    """
    rows = returns.where(F.col("daily_return").isNotNull())
    market = rows.groupBy("date").agg(F.avg("daily_return").alias("market_return"))
    joined = rows.join(market, "date").withColumn("year", trade_year("date"))
    r, m = F.col("daily_return"), F.col("market_return")
    return joined.groupBy("ticker", "year").agg(
        F.count(F.lit(1)).alias("days"),
        F.try_divide(F.covar_samp(r, m), F.stddev_samp(r) * F.stddev_samp(m)).alias("correlation"),
        F.try_divide(F.covar_samp(r, m), F.var_samp(m)).alias("beta"))


# DuckDB statements stating what the time-series views return.

def _sql():
    from bourse.operators.stats import _pct, statement
    returns_cte = f"""returns AS (
    SELECT ticker, date, close, prev_date, prev_close,
           {_pct('prev_close', 'close')} AS daily_return
    FROM (SELECT ticker, date, close,
                 lag(date) OVER (PARTITION BY ticker ORDER BY date) AS prev_date,
                 lag(close) OVER (PARTITION BY ticker ORDER BY date) AS prev_close
          FROM quotes WHERE close IS NOT NULL))"""
    returns = statement(returns_cte, select="SELECT * FROM returns")
    monthly = statement(select="""SELECT ticker, date_trunc('month', date)::DATE AS month,
       arg_min(close, date) FILTER (WHERE close IS NOT NULL) AS first_close,
       arg_max(close, date) FILTER (WHERE close IS NOT NULL) AS last_close,
       min(low) AS min_low, max(high) AS max_high, sum(volume) AS sum_volume, count(*) AS days
FROM quotes GROUP BY ALL""")
    rolling = statement(select="""SELECT ticker, date,
       avg(close) OVER w AS avg_close_20, CAST(count(close) OVER w AS INTEGER) AS window_size
FROM quotes WHERE close IS NOT NULL
WINDOW w AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)""")
    spikes = statement(select="""SELECT ticker, date, volume, base_volume, volume / base_volume AS ratio
FROM (SELECT ticker, date, volume, avg(volume) OVER w AS base_volume, count(volume) OVER w AS n
      FROM quotes WHERE volume IS NOT NULL
      WINDOW w AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING))
WHERE n = 20 AND base_volume > 0 AND volume >= 5 * base_volume""")
    volatility = statement(returns_cte, select="""SELECT ticker, CAST(year(date) AS INTEGER) AS year,
       count(*) AS returns, stddev_samp(daily_return) AS volatility
FROM returns WHERE daily_return IS NOT NULL GROUP BY ALL""")
    drawdown = statement(select="""SELECT ticker, year, max(dd) AS max_drawdown,
       arg_min(date, (-dd, date)) AS trough_date
FROM (SELECT ticker, date, CAST(year(date) AS INTEGER) AS year,
             (max(close) OVER w - close) / max(close) OVER w * 100 AS dd
      FROM quotes WHERE close > 0
      WINDOW w AS (PARTITION BY ticker, year(date) ORDER BY date
                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
GROUP BY ALL""")
    streaks = statement(select="""SELECT ticker, year, CAST(coalesce(max(len), 0) AS INTEGER) AS longest_run,
       arg_min(run_end, (-len, run)) FILTER (WHERE len > 0) AS run_end
FROM (SELECT ticker, year, run, sum(CAST(rise AS INTEGER)) AS len,
             max(date) FILTER (WHERE rise) AS run_end
      FROM (SELECT *, sum(CASE WHEN rise THEN 0 ELSE 1 END) OVER (PARTITION BY ticker, year
                    ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
            FROM (SELECT ticker, date, CAST(year(date) AS INTEGER) AS year,
                         coalesce(close > lag(close) OVER (PARTITION BY ticker, year(date)
                                                           ORDER BY date), false) AS rise
                  FROM quotes WHERE close IS NOT NULL))
      GROUP BY ALL)
GROUP BY ALL""")
    lifetime = statement(select=f"""SELECT ticker, name, first_date, last_date, first_close, last_close,
       {_pct('first_close', 'last_close')} AS total_change, years, quotes
FROM (SELECT ticker, name, min(date) AS first_date, max(date) AS last_date,
             arg_min(close, date) AS first_close, arg_max(close, date) AS last_close,
             count(DISTINCT year(date)) AS years, count(*) AS quotes
      FROM quotes WHERE close IS NOT NULL GROUP BY ALL)""")
    gaps = statement(select="""SELECT ticker, date AS gap_start, nxt AS gap_end,
       CAST(nxt - date AS INTEGER) AS gap_days
FROM (SELECT ticker, date, lead(date) OVER (PARTITION BY ticker ORDER BY date) AS nxt FROM quotes)
WHERE nxt - date > 7""")
    beta = statement(returns_cte, select="""SELECT r.ticker, CAST(year(r.date) AS INTEGER) AS year,
       count(*) AS days, corr(r.daily_return, m.market_return) AS correlation,
       covar_samp(r.daily_return, m.market_return) / var_samp(m.market_return) AS beta
FROM returns r
JOIN (SELECT date, avg(daily_return) AS market_return FROM returns
      WHERE daily_return IS NOT NULL GROUP BY date) m ON r.date = m.date
WHERE r.daily_return IS NOT NULL GROUP BY ALL""")
    index = statement("""changes AS (
    SELECT sector, date, (close / lag(close) OVER (PARTITION BY ticker ORDER BY date) - 1) * 100 AS change
    FROM quotes WHERE close > 0),
days AS (
    SELECT sector, date, count(*) AS stocks, avg(change) AS mean_return FROM changes GROUP BY ALL)""",
                      select="""SELECT *, 100 * product(coalesce(1 + mean_return / 100, 1))
       OVER (PARTITION BY sector ORDER BY date) AS level
FROM days""")
    return (returns_cte, returns, monthly, rolling, spikes, volatility, drawdown, streaks,
            lifetime, gaps, beta, index)


(RETURNS_CTE, DAILY_RETURNS_SQL, MONTHLY_TICKER_BARS_SQL, ROLLING_AVERAGE_CLOSE_SQL,
 VOLUME_SPIKE_DAYS_SQL, TICKER_YEAR_VOLATILITY_SQL, TICKER_YEAR_DRAWDOWN_SQL,
 RISING_STREAKS_SQL, TICKER_LIFETIME_SUMMARY_SQL, TRADING_GAPS_SQL, TICKER_MARKET_BETA_SQL,
 SECTOR_DAILY_INDEX_SQL) = _sql()

VOLUME_SPIKE_STUDY_SQL = f"""WITH r AS (
    SELECT ticker, date, daily_return - avg(daily_return) OVER (PARTITION BY date) AS abnormal,
           row_number() OVER (PARTITION BY ticker ORDER BY date) AS place
    FROM ({DAILY_RETURNS_SQL})),
events AS (SELECT r.* FROM r JOIN ({VOLUME_SPIKE_DAYS_SQL}) s ON r.ticker = s.ticker AND r.date = s.date),
means AS (
    SELECT k, count(r.abnormal) AS events, avg(r.abnormal) AS mean_abnormal,
           count(*) FILTER (WHERE r.abnormal > 1e-9) AS gainers
    FROM range(-{BEFORE_EVENT}, {AFTER_EVENT + 1}) AS o(k) LEFT JOIN events e ON true
         LEFT JOIN r ON r.ticker = e.ticker AND r.place = e.place + k
    GROUP BY k)
SELECT CAST(k AS INTEGER) AS "offset", events, mean_abnormal, gainers,
       sum(coalesce(mean_abnormal, 0)) OVER (ORDER BY k) AS cumulative
FROM means"""
