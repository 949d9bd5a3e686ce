"""Approximate aggregates with stated error bounds.

Sketches keep memory per group fixed however large the group grows: a
HyperLogLog++ register set for distinct counts and a quantile summary
(relative rank error 1/accuracy) for percentiles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bourse.functions.columns import trade_year

QUANTILE_ACCURACY = 10000  # rank error at most n / 10000


def approx_distinct_tickers_sector_year(quotes: DataFrame, rsd: float = 0.01) -> DataFrame:
    return (quotes.groupBy("sector", trade_year("date").alias("year"))
            .agg(F.approx_count_distinct("ticker", rsd).alias("approx_tickers")))


def approx_volume_quantiles_industry_year(quotes: DataFrame) -> DataFrame:
    q = F.percentile_approx("volume", [0.5, 0.9], QUANTILE_ACCURACY)
    return (quotes.where(F.col("volume").isNotNull())
            .groupBy("sector", "industry", trade_year("date").alias("year"))
            .agg(q.alias("_q"))
            .select("sector", "industry", "year", F.col("_q")[0].alias("p50_volume"),
                    F.col("_q")[1].alias("p90_volume")))


def approx_return_quantiles_year(returns: DataFrame) -> DataFrame:
    q = F.percentile_approx("daily_return", [0.01, 0.5, 0.99], QUANTILE_ACCURACY)
    return (returns.where(F.col("daily_return").isNotNull())
            .groupBy(trade_year("date").alias("year")).agg(q.alias("_q"))
            .select("year", F.col("_q")[0].alias("p01"), F.col("_q")[1].alias("p50"),
                    F.col("_q")[2].alias("p99")))


def feed_heavy_tickers(prices: DataFrame, share: float = 0.01) -> DataFrame:
    """Per year of trade date, tickers holding at least ``share`` of that
    year's distinct messages, with their message counts.

    Counts are exact: copies of a message are folded by a partial
    aggregation on (year, ticker, msg_id), then counted per ticker; the
    yearly totals are one row per year.
    """
    dated = prices.where(F.col("date").isNotNull()).withColumn("year", trade_year("date"))
    per_ticker = (dated.select("year", "ticker", "msg_id").distinct()
                  .groupBy("year", "ticker").agg(F.count(F.lit(1)).alias("approx_messages")))
    totals = per_ticker.groupBy("year").agg(F.sum("approx_messages").alias("_n"))
    return (per_ticker.join(F.broadcast(totals), "year")
            .where(F.col("approx_messages") >= F.lit(share) * F.col("_n"))
            .select("year", "ticker", "approx_messages"))


# DuckDB statement giving the exact counts the approximate heavy-ticker
# report must contain.
FEED_HEAVY_TICKERS_SQL = """WITH m AS (
    SELECT DISTINCT msg_id, ticker, CAST(year(date) AS INTEGER) AS year
    FROM daily_prices WHERE date IS NOT NULL),
c AS (SELECT year, ticker, count(*) AS approx_messages FROM m GROUP BY ALL),
t AS (SELECT year, sum(approx_messages) AS n FROM c GROUP BY year)
SELECT c.year, c.ticker, c.approx_messages FROM c JOIN t USING (year)
WHERE c.approx_messages >= 0.01 * t.n"""
