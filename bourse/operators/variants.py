"""Alternative readings of the yearly statistics.

Older versions of the reports computed some figures differently: anchored
on the whole market's first and last trading day, comparing numbers as
text, choosing leaders per industry label across sectors, or resolving
ties to the greatest ticker.  Each reading is kept as its own operator so
the figures can be reproduced and compared with the defaults.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bourse.functions.columns import pct_change, trade_year
from bourse.functions.text import plain_decimal
from bourse.operators import stats


def year_bounds(quotes: DataFrame) -> DataFrame:
    """Per year, the market's first and last trading date (one row per
    year, so the table is bounded by the calendar)."""
    return (quotes.groupBy(trade_year("date").alias("year"))
            .agg(F.min("date").alias("market_first"), F.max("date").alias("market_last")))


def ticker_year_market_anchored_change(quotes: DataFrame) -> DataFrame:
    """Per ticker-year, the change between the closes on the whole market's
    first and last trading day of that year (NULL when the stock has no
    close on either day)."""
    dated = quotes.withColumn("year", trade_year("date"))
    anchored = dated.join(F.broadcast(year_bounds(quotes)), "year")
    out = anchored.groupBy("ticker", "year", "market_first", "market_last").agg(
        F.max(F.when(F.col("date") == F.col("market_first"), F.col("close"))).alias("first_close"),
        F.max(F.when(F.col("date") == F.col("market_last"), F.col("close"))).alias("last_close"))
    return out.withColumn("pct_change", pct_change("first_close", "last_close"))


def _boundary(first, last):
    return (F.when(first == last, F.lit("both"))
            .when(F.col("date") == first, F.lit("first")).otherwise(F.lit("last")))


def market_boundary_quotes(quotes: DataFrame) -> DataFrame:
    """Quotes dated on the market's first or last trading day of their year."""
    bounds = year_bounds(quotes)
    ends = bounds.select("year", "market_first", "market_last",
                         F.explode(F.array_distinct(F.array("market_first", "market_last")))
                         .alias("date"))
    hits = quotes.withColumn("year", trade_year("date")).join(F.broadcast(ends), ["year", "date"])
    return hits.select("ticker", "date", "year",
                       _boundary(F.col("market_first"), F.col("market_last")).alias("boundary"),
                       "close")


def ticker_boundary_quotes(quotes: DataFrame) -> DataFrame:
    """Quotes on each stock's own first or last trading day of each year.

    The ticker-year date range is aggregated first and joined back on
    (ticker, year, date), so no task holds a whole ticker-year."""
    dated = quotes.withColumn("year", trade_year("date"))
    spans = dated.groupBy("ticker", "year").agg(F.min("date").alias("first"),
                                                F.max("date").alias("last"))
    ends = spans.select("ticker", "year", "first", "last",
                        F.explode(F.array_distinct(F.array("first", "last"))).alias("date"))
    hits = dated.join(ends, ["ticker", "year", "date"])
    return hits.select("ticker", "date", "year",
                       _boundary(F.col("first"), F.col("last")).alias("boundary"), "close")


def daily_quotes_with_year_change(quotes: DataFrame) -> DataFrame:
    """Every quote with the percent change of its stock-year.

    A ticker-year holds at most one quote per calendar day, so a window
    over it is bounded; one shuffle serves the whole job.
    """
    dated = quotes.withColumn("year", trade_year("date"))
    w = Window.partitionBy("ticker", "year")
    has_close = F.col("close").isNotNull()
    first_close = F.min_by("close", F.when(has_close, F.col("date"))).over(w)
    last_close = F.max_by("close", F.when(has_close, F.col("date"))).over(w)
    return dated.select(
        "ticker", "date", "sector", "industry", "year", "close", "volume",
        pct_change(first_close, last_close).alias("pct_change"))


def top_gainer_rows_by_industry(ty: DataFrame) -> DataFrame:
    """Ticker-years with the greatest change per (industry label, year),
    sector ignored, every tie kept.  Joining on the winning value as part
    of the key spreads a large group over many tasks."""
    best = (ty.groupBy("industry", "year").agg(F.max("pct_change").alias("pct_change"))
            .where(F.col("pct_change").isNotNull()))
    return (ty.join(best, ["industry", "year", "pct_change"])
            .select("sector", "industry", "year", "ticker", "pct_change"))


def top_volume_rows_by_industry(quotes: DataFrame) -> DataFrame:
    """Quotes with the greatest single-day volume per (industry label, year),
    sector ignored, every tie kept."""
    dated = quotes.withColumn("year", trade_year("date"))
    best = (dated.groupBy("industry", "year").agg(F.max("volume").alias("volume"))
            .where(F.col("volume").isNotNull()))
    return (dated.join(best, ["industry", "year", "volume"])
            .select("sector", "industry", "year", "ticker", "date", "volume"))


def _label(value: str) -> F.Column:
    return F.concat(plain_decimal(value), F.lit("-"), F.col("ticker"))


def industry_leaders_across_sectors(gainers: DataFrame, volumes: DataFrame) -> DataFrame:
    """Industry-years whose leaders, chosen per industry label across
    sectors, include both a gainer and a volume leader in the same sector.
    Each side keeps its greatest ``value-ticker`` label, compared as text."""
    keys = ["sector", "industry", "year"]
    g = gainers.groupBy(*keys).agg(F.max(_label("pct_change")).alias("gainer_label"))
    v = volumes.groupBy(*keys).agg(F.max(_label("volume")).alias("volume_label"))
    return g.join(v, keys)


def industry_leaders_greatest_ticker(ty: DataFrame) -> DataFrame:
    """Industry leaders with ties resolved to the greatest ticker."""
    iy = stats.industry_year_stats(ty, greatest_ticker=True)
    return iy.select("sector", "industry", "year", "gainer_ticker", "gainer_pct",
                     "volume_ticker", "volume_peak")


def ticker_year_high_at_max_low(quotes: DataFrame) -> DataFrame:
    """Per ticker-year, the greatest low and the high of that day (the
    greatest high among days sharing it)."""
    rows = quotes.where(F.col("low").isNotNull()).withColumn("year", trade_year("date"))
    return rows.groupBy("ticker", "year").agg(
        F.max("low").alias("max_low"),
        F.max_by("high", F.struct("low", "high")).alias("high_at_max_low"))


def ticker_year_text_extremes(parsed: DataFrame) -> DataFrame:
    """Per ticker-year of the quote files: the smallest low, greatest high
    and greatest volume compared as the text written in the file, where
    ``900.0`` beats ``1000.0``.  Empty fields are ignored."""
    def text(c: str) -> F.Column:
        return F.when(F.col(c) != "", F.col(c))
    return (parsed.withColumn("year", trade_year("date"))
            .groupBy("ticker", "year").agg(
                F.min(text("low_text")).alias("min_low_text"),
                F.max(text("high_text")).alias("max_high_text"),
                F.max(text("volume_text")).alias("max_volume_text")))


def top_volume_text_rows_by_industry(parsed: DataFrame) -> DataFrame:
    """Quote-file rows whose volume, compared as the text written in the
    file, is the greatest per (industry label, year), sector ignored, every
    tie kept.  In text order ``950.0`` beats ``1000.0``, so this names the
    leader the way a string comparison of the file does."""
    rows = (parsed.where(F.col("volume_text") != "")
            .withColumn("year", trade_year("date")))
    best = rows.groupBy("industry", "year").agg(F.max("volume_text").alias("volume_text"))
    return (rows.join(best, ["industry", "year", "volume_text"])
            .select("sector", "industry", "year", "ticker", "date", "volume_text"))


# DuckDB statements stating what the variants return.

def _sql():
    from bourse.operators.stats import TICKER_YEARS_CTE, _pct, industry_years_cte, statement
    dated = "dated AS (SELECT *, CAST(year(date) AS INTEGER) AS year FROM quotes)"
    bounds = ("bounds AS (SELECT year, min(date) AS market_first, max(date) AS market_last "
              "FROM dated GROUP BY year)")
    anchored = statement(dated, bounds, select=f"""SELECT ticker, year, market_first, market_last,
       first_close, last_close, {_pct('first_close', 'last_close')} AS pct_change
FROM (SELECT d.ticker, d.year, b.market_first, b.market_last,
             max(d.close) FILTER (WHERE d.date = b.market_first) AS first_close,
             max(d.close) FILTER (WHERE d.date = b.market_last) AS last_close
      FROM dated d JOIN bounds b ON d.year = b.year GROUP BY ALL)""")
    boundary = ("CASE WHEN lo = hi THEN 'both' WHEN date = lo THEN 'first' ELSE 'last' END")
    market = statement(dated, bounds, select=f"""SELECT ticker, date, year, {boundary} AS boundary, close
FROM (SELECT d.*, b.market_first AS lo, b.market_last AS hi FROM dated d JOIN bounds b USING (year))
WHERE date = lo OR date = hi""")
    own = statement(dated, select=f"""SELECT ticker, date, year, {boundary} AS boundary, close
FROM (SELECT *, min(date) OVER (PARTITION BY ticker, year) AS lo,
             max(date) OVER (PARTITION BY ticker, year) AS hi FROM dated)
WHERE date = lo OR date = hi""")
    with_change = statement(TICKER_YEARS_CTE, dated, select="""SELECT d.ticker, d.date, d.sector, d.industry, d.year, d.close, d.volume, t.pct_change
FROM dated d JOIN ticker_years t ON d.ticker = t.ticker AND d.year = t.year""")
    gainer_rows = """SELECT sector, industry, year, ticker, pct_change FROM (
    SELECT *, max(pct_change) OVER (PARTITION BY industry, year) AS best FROM ticker_years)
WHERE pct_change = best"""
    volume_rows = """SELECT sector, industry, year, ticker, date, volume FROM (
    SELECT *, max(volume) OVER (PARTITION BY industry, year) AS best FROM dated)
WHERE volume = best"""
    gainers = statement(TICKER_YEARS_CTE, select=gainer_rows)
    volumes = statement(dated, select=volume_rows)
    label = "(CAST({v} AS VARCHAR) || '-' || ticker)"
    across = statement(TICKER_YEARS_CTE, dated, f"g AS ({gainer_rows})", f"v AS ({volume_rows})",
                       select=f"""SELECT sector, industry, year, gainer_label, volume_label
FROM (SELECT sector, industry, year, max({label.format(v='pct_change')}) AS gainer_label
      FROM g GROUP BY ALL)
JOIN (SELECT sector, industry, year, max({label.format(v='volume')}) AS volume_label
      FROM v GROUP BY ALL) USING (sector, industry, year)""")
    greatest = statement(TICKER_YEARS_CTE, industry_years_cte(greatest=True), select="""SELECT sector, industry, year, gainer_ticker, gainer_pct, volume_ticker, volume_peak
FROM industry_years""")
    high_low = statement(dated, select="""SELECT ticker, year, max_low,
       max(high) FILTER (WHERE low = max_low) AS high_at_max_low
FROM (SELECT *, max(low) OVER (PARTITION BY ticker, year) AS max_low
      FROM dated WHERE low IS NOT NULL)
GROUP BY ALL""")
    return anchored, market, own, with_change, gainers, volumes, across, greatest, high_low


(MARKET_ANCHORED_CHANGE_SQL, MARKET_BOUNDARY_QUOTES_SQL, TICKER_BOUNDARY_QUOTES_SQL,
 DAILY_QUOTES_WITH_YEAR_CHANGE_SQL, TOP_GAINER_ROWS_SQL, TOP_VOLUME_ROWS_SQL,
 LEADERS_ACROSS_SECTORS_SQL, LEADERS_GREATEST_TICKER_SQL, HIGH_AT_MAX_LOW_SQL) = _sql()


def _text_extremes_sql():
    from bourse.sources.quote_lines import CLASSIFIED_LINES_CTE
    return f"""WITH {CLASSIFIED_LINES_CTE}
SELECT ticker, CAST(year(date) AS INTEGER) AS year,
       min(low_text) FILTER (WHERE low_text <> '') AS min_low_text,
       max(high_text) FILTER (WHERE high_text <> '') AS max_high_text,
       max(volume_text) FILTER (WHERE volume_text <> '') AS max_volume_text
FROM parsed GROUP BY ALL"""


TEXT_EXTREMES_SQL = _text_extremes_sql()


def _text_volume_sql():
    from bourse.sources.quote_lines import CLASSIFIED_LINES_CTE
    return f"""WITH {CLASSIFIED_LINES_CTE},
r AS (SELECT *, CAST(year(date) AS INTEGER) AS year FROM parsed WHERE volume_text <> '')
SELECT sector, industry, year, ticker, date, volume_text FROM (
    SELECT *, max(volume_text) OVER (PARTITION BY industry, year) AS best FROM r)
WHERE volume_text = best"""


TOP_VOLUME_TEXT_ROWS_SQL = _text_volume_sql()
