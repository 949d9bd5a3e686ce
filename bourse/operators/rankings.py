"""Rankings and summaries over the ticker-year table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bourse.operators.grouped import (dense_value_ranks, exact_median,
                                      offsets_within_groups, top_k_per_group)


def top_k_gainers_per_sector_year(ty: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` greatest yearly changes per sector and year (ties by ticker)."""
    rows = ty.where(F.col("pct_change").isNotNull()).select("sector", "year", "ticker",
                                                            "pct_change")
    top = top_k_per_group(rows, ["sector", "year"],
                          [F.col("pct_change").desc(), F.col("ticker").asc()], k)
    return top.select("sector", "year", "position", "ticker", "pct_change")


def ticker_rank_in_industry_year(ty: DataFrame) -> DataFrame:
    """Every stock's rank by yearly change within its sector, industry and
    year: 1 + the number of members with a greater change."""
    keys = ["sector", "industry", "year"]
    ranked = dense_value_ranks(ty.select("ticker", *keys, "pct_change"), keys, "pct_change")
    return ranked.select("ticker", "year", "sector", "industry", "pct_change", "rank",
                         "members")


def _change_counts():
    change = F.col("pct_change")
    return [F.avg(change).alias("mean_change"),
            F.count(F.when(change > 0, 1)).alias("advancers"),
            F.count(F.when(change < 0, 1)).alias("decliners")]


def sector_year_summary(ty: DataFrame) -> DataFrame:
    """Per sector and year: stocks, traded volume, mean and median change,
    advancing and declining stocks."""
    keys = ["sector", "year"]
    base = ty.groupBy(*keys).agg(F.count(F.lit(1)).alias("tickers"),
                                 F.sum("sum_volume").alias("sum_volume"), *_change_counts())
    median = exact_median(ty, keys, "pct_change", "median_change")
    return (base.join(median, keys, "left")
            .select("sector", "year", "tickers", "sum_volume", "mean_change", "median_change",
                    "advancers", "decliners"))


def yearly_market_summary(ty: DataFrame) -> DataFrame:
    """Per calendar year across the market."""
    return ty.groupBy("year").agg(
        F.count(F.lit(1)).alias("tickers"), F.sum("days").alias("quotes"),
        F.sum("sum_volume").alias("sum_volume"), *_change_counts()
    ).select("year", "tickers", "quotes", "sum_volume", "mean_change", "advancers", "decliners")


def sector_rank_changes(iy: DataFrame) -> DataFrame:
    """Each sector's rank within its year and its move since the year before.

    A sector's score is the greatest close total among its industries that
    year; sectors without one come last, and equal scores go by name.  A move
    is positive for a climb and NULL if the sector has no row in the calendar
    year before.  Both windows hold one row per sector or per year.
    """
    scores = iy.groupBy("sector", "year").agg(F.max("sum_close").alias("score"))
    ranked = scores.withColumn("rank", F.row_number().over(
        Window.partitionBy("year").orderBy(F.col("score").desc_nulls_last(), "sector")))
    before = Window.partitionBy("sector").orderBy("year")
    previous = F.when(F.lag("year").over(before) == F.col("year") - 1, F.lag("rank").over(before))
    return (ranked.withColumn("previous_rank", previous)
            .withColumn("move", F.col("previous_rank") - F.col("rank")))


def ticker_relative_strength(ty: DataFrame, iy: DataFrame) -> DataFrame:
    """How far each stock's yearly change beat its industry's, and its rank by
    that within the sector and year (equal values share a rank)."""
    changes = iy.select("sector", "industry", "year", "industry_change")
    rows = (ty.select("ticker", "year", "sector", "industry", "pct_change")
            .join(changes, ["sector", "industry", "year"])
            .withColumn("relative_strength",
                        F.round(F.col("pct_change") - F.col("industry_change"), 6)))
    ranked = dense_value_ranks(rows, ["sector", "year"], "relative_strength")
    return ranked.select("ticker", "year", "sector", "industry", "pct_change", "industry_change",
                         "relative_strength", "rank")


def momentum_deciles(ty: DataFrame) -> DataFrame:
    """Mean change of stocks grouped, per year, into tenths by their change in
    the year before.

    A stock takes part in a year if it has a change in both years.  Positions
    come from range partitions, so no task holds all stocks of a year.
    """
    own = Window.partitionBy("ticker").orderBy("year")
    prior = F.when(F.lag("year").over(own) == F.col("year") - 1, F.lag("pct_change").over(own))
    both = (ty.select("ticker", "year", "pct_change").withColumn("prior_change", prior)
            .where(F.col("pct_change").isNotNull() & F.col("prior_change").isNotNull()))
    placed = offsets_within_groups(both, ["year"], [F.col("prior_change"), F.col("ticker")],
                                   name="before", total="members")
    change, year = F.col("pct_change"), Window.partitionBy("year")
    deciles = (placed
               .withColumn("decile", (F.floor(F.col("before") * 10 / F.col("members")) + 1).cast("int"))
               .groupBy("year", "decile")
               .agg(F.count(F.lit(1)).alias("stocks"),
                    F.avg("prior_change").alias("mean_prior_change"),
                    F.avg(change).alias("mean_change"),
                    F.count(F.when(change > 0, 1)).alias("advancers"),
                    F.sum(change).alias("total")))
    return deciles.select("year", "decile", "stocks", "mean_prior_change", "mean_change", "advancers",
                          (F.sum("total").over(year) / F.sum("stocks").over(year)).alias("market_change"))


# DuckDB statements stating what the rankings return.

def _sql():
    from bourse.operators.stats import INDUSTRY_YEARS_CTE, TICKER_YEARS_CTE, statement
    top_k = statement(TICKER_YEARS_CTE, select="""SELECT sector, year, position, ticker, pct_change
FROM (SELECT sector, year, ticker, pct_change,
             CAST(row_number() OVER (PARTITION BY sector, year
                                     ORDER BY pct_change DESC, ticker) AS INTEGER) AS position
      FROM ticker_years WHERE pct_change IS NOT NULL)
WHERE position <= 5""")
    rank = statement(TICKER_YEARS_CTE, select="""SELECT ticker, year, sector, industry, pct_change,
       CAST(CASE WHEN pct_change IS NULL THEN NULL
                 ELSE rank() OVER (PARTITION BY sector, industry, year
                                   ORDER BY pct_change DESC NULLS LAST) END AS INTEGER) AS rank,
       count(*) OVER (PARTITION BY sector, industry, year) AS members
FROM ticker_years""")
    counts = """avg(pct_change) AS mean_change, count(*) FILTER (WHERE pct_change > 0) AS advancers,
       count(*) FILTER (WHERE pct_change < 0) AS decliners"""
    sector_year = statement(TICKER_YEARS_CTE, select=f"""SELECT sector, year, count(*) AS tickers,
       sum(sum_volume) AS sum_volume, {counts.split(',')[0]},
       median(pct_change) AS median_change, {','.join(counts.split(',')[1:])}
FROM ticker_years GROUP BY ALL""")
    yearly = statement(TICKER_YEARS_CTE, select=f"""SELECT year, count(*) AS tickers, CAST(sum(days) AS BIGINT) AS quotes,
       sum(sum_volume) AS sum_volume, {counts}
FROM ticker_years GROUP BY ALL""")
    moves = statement(TICKER_YEARS_CTE, INDUSTRY_YEARS_CTE, """ranks AS (
    SELECT sector, year, max(sum_close) AS score,
           CAST(row_number() OVER (PARTITION BY year ORDER BY max(sum_close) DESC NULLS LAST, sector)
                AS INTEGER) AS rank
    FROM industry_years GROUP BY sector, year)""", select="""SELECT r.sector, r.year, r.score, r.rank,
       p.rank AS previous_rank, p.rank - r.rank AS move
FROM ranks r LEFT JOIN ranks p ON p.sector = r.sector AND p.year = r.year - 1""")
    strength = statement(TICKER_YEARS_CTE, INDUSTRY_YEARS_CTE, """strengths AS (
    SELECT ticker, year, sector, industry, pct_change, industry_change,
           round(pct_change - industry_change, 6) AS relative_strength
    FROM ticker_years JOIN industry_years USING (sector, industry, year))""", select="""SELECT *,
       CAST(CASE WHEN relative_strength IS NOT NULL
                 THEN rank() OVER (PARTITION BY sector, year ORDER BY relative_strength DESC NULLS LAST)
            END AS INTEGER) AS rank
FROM strengths""")
    momentum = statement(TICKER_YEARS_CTE, """pairs AS (
    SELECT t.ticker, t.year, p.pct_change AS prior_change, t.pct_change
    FROM ticker_years t JOIN ticker_years p ON p.ticker = t.ticker AND p.year = t.year - 1
    WHERE t.pct_change IS NOT NULL AND p.pct_change IS NOT NULL),
placed AS (
    SELECT *, avg(pct_change) OVER (PARTITION BY year) AS market_change,
           CAST(1 + 10 * (row_number() OVER (PARTITION BY year ORDER BY prior_change, ticker) - 1)
                // count(*) OVER (PARTITION BY year) AS INTEGER) AS decile
    FROM pairs)""", select="""SELECT year, decile, count(*) AS stocks, avg(prior_change) AS mean_prior_change,
       avg(pct_change) AS mean_change, count(*) FILTER (WHERE pct_change > 0) AS advancers,
       any_value(market_change) AS market_change
FROM placed GROUP BY year, decile""")
    return top_k, rank, sector_year, yearly, moves, strength, momentum


(TOP_K_GAINERS_SQL, TICKER_RANK_IN_INDUSTRY_YEAR_SQL, SECTOR_YEAR_SUMMARY_SQL,
 YEARLY_MARKET_SUMMARY_SQL, SECTOR_RANK_CHANGES_SQL, TICKER_RELATIVE_STRENGTH_SQL,
 MOMENTUM_DECILES_SQL) = _sql()
