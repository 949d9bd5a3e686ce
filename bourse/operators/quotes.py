"""Building the quotes table from the feed and the listings.

The quotes table has one row per current dated bar with the company's
cleaned labels; both yearly reports read it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bourse.operators.feed import CURRENT_BARS_CTE, current_bars
from bourse.operators.grouped import offsets_within_groups
from bourse.operators.listings import CLEAN_LISTINGS_CTE, clean_listings
from bourse.schemas import QUOTE_COLUMNS

LABELS = ["name", "sector", "industry"]
QUOTE_VALUES = ["close", "low", "high", "volume"]


def label_bars(bars: DataFrame, listings: DataFrame) -> DataFrame:
    """Bars with their ticker's cleaned labels (empty when unlisted).

    The join is an ordinary left join on ticker: adaptive execution turns it
    into a broadcast join at run time when the cleaned listings turn out
    small, and keeps a shuffle join when they do not.
    """
    labels = clean_listings(listings).select("ticker", *LABELS)
    joined = bars.join(labels, "ticker", "left")
    others = [c for c in bars.columns if c != "ticker"]
    return joined.select("ticker", *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in LABELS],
                         *others)


def prepare_quotes(listings: DataFrame, prices: DataFrame, pick_bars=current_bars) -> DataFrame:
    """Current dated bars joined to their cleaned listing; bars of unlisted
    tickers get empty labels.  ``pick_bars`` chooses which message of a
    ticker-day counts (the current one by default)."""
    bars = pick_bars(prices, QUOTE_VALUES)
    return label_bars(bars, listings).select(*QUOTE_COLUMNS)


def listing_price_merge(listings: DataFrame, prices: DataFrame) -> DataFrame:
    """Full merge of cleaned listings and current bars on ticker: listed
    tickers without bars keep one row with NULL bar columns, bars without a
    listing keep NULL labels."""
    bars = current_bars(prices, QUOTE_VALUES)
    labels = clean_listings(listings)
    return (labels.join(bars, "ticker", "full")
            .select("ticker", "exchange", *LABELS, *QUOTE_VALUES, "date"))


def replicate_quotes(quotes: DataFrame, times: int) -> DataFrame:
    """Every row exactly ``times`` times, in a single scan of the input."""
    return (quotes.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.lit(times))))
            .select(*QUOTE_COLUMNS))


def with_offsets(df: DataFrame, order: list[str], weight: str | None = None,
                 name: str = "position", total: str | None = None) -> DataFrame:
    """Adds ``name``: the sum of ``weight`` (1 per row by default) over all
    rows that come before this one in ``order`` (unique per row); with
    ``total`` set, that column carries the sum over all rows.

    The whole table is one group of ``offsets_within_groups``: rows are
    range-partitioned on the order, so no task holds more than one
    partition, and only one total per partition is combined.
    """
    return offsets_within_groups(df, [], [F.col(c) for c in order],
                                 weight=None if weight is None else F.col(weight),
                                 name=name, total=total)


def quote_prefix(quotes: DataFrame, divisor: int) -> DataFrame:
    """The first ``floor(n / divisor)`` quotes in (ticker, date) order.

    A prefix, not a sample: every kept row precedes every dropped row.  The
    row count n and each row's position are computed distributed (see
    ``with_offsets``); no sort funnels the table through one task.
    """
    positioned = with_offsets(quotes, ["ticker", "date"], total="_total")
    return (positioned.where(F.col("position") < F.floor(F.col("_total") / F.lit(divisor)))
            .select(*QUOTE_COLUMNS))


# DuckDB statements stating what the quote operators return.
QUOTES_CTE = """quotes AS (
    SELECT b.ticker, coalesce(l.name, '') AS name, coalesce(l.sector, '') AS sector,
           coalesce(l.industry, '') AS industry, b.close, b.low, b.high, b.volume, b.date
    FROM current_bars b LEFT JOIN clean_listings l ON b.ticker = l.ticker)"""

BASE_CTES = f"{CURRENT_BARS_CTE},\n{CLEAN_LISTINGS_CTE},\n{QUOTES_CTE}"

PREPARE_QUOTES_SQL = f"""WITH {BASE_CTES}
SELECT ticker, name, sector, industry, close, low, high, volume, date FROM quotes"""

LISTING_PRICE_MERGE_SQL = f"""WITH {CURRENT_BARS_CTE},
{CLEAN_LISTINGS_CTE}
SELECT coalesce(l.ticker, b.ticker) AS ticker, l.exchange, l.name, l.sector, l.industry,
       b.close, b.low, b.high, b.volume, b.date
FROM clean_listings l FULL OUTER JOIN current_bars b ON l.ticker = b.ticker"""

REPLICATE_QUOTES_SQL = f"""WITH {BASE_CTES}
SELECT CAST(k AS INTEGER) AS k, ticker, name, sector, industry, close, low, high, volume, date
FROM quotes, (SELECT 2 AS k FROM range(2) UNION ALL SELECT 5 FROM range(5))"""

QUOTE_PREFIX_SQL = f"""WITH {BASE_CTES}
SELECT divisor, ticker, name, sector, industry, close, low, high, volume, date
FROM (SELECT *, row_number() OVER (ORDER BY ticker, date) AS pos, count(*) OVER () AS n FROM quotes),
     (VALUES (5), (2)) AS cuts(divisor)
WHERE pos <= n // divisor"""
