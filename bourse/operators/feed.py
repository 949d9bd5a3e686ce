"""Operators over the raw feed of daily bars.

The feed carries one message per published bar.  A ticker-day may be
published several times (corrections, re-sent intraday updates of a hot
ticker) and a message may be delivered more than once (exact copies with the
same ``msg_id``).  The vendor's current bar of a ticker-day is its message
with the latest ``sent_at``, ties to the greatest ``msg_id``.
"""

from __future__ import annotations

from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BAR_VALUES = ["open", "close", "adj_close", "low", "high", "volume"]

_MSG_ID_OFFSET = "9223372036854775808"  # 2^63: shifts any bigint to >= 0
_MSG_ID_SPAN = "100000000000000000000"  # 10^20 > 2^64


def version_key(sent_at: str = "sent_at", msg_id: str = "msg_id") -> Column:
    """One fixed-width number ordered like ``(sent_at, msg_id)``.

    ``unix_micros(sent_at) * 10^20 + (msg_id + 2^63)`` as ``decimal(38,0)``.
    A single decimal keeps ``max_by``/``min_by`` inside hash aggregation
    (a struct ordering key would force a sort-based aggregate).
    """
    return F.expr(
        f"cast(unix_micros({sent_at}) as decimal(38,0)) * cast({_MSG_ID_SPAN} as decimal(21,0))"
        f" + (cast({msg_id} as decimal(20,0)) + cast({_MSG_ID_OFFSET} as decimal(20,0)))"
    ).cast("decimal(38,0)")


def _pick_bars(pick, columns: list[str]) -> list[Column]:
    key = version_key()
    return [pick(c, key).alias(c) for c in columns]


def current_bars(prices: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per (ticker, date) holding the current message's values.

    Undated messages are ignored.  Copies of a message are harmless because
    they carry the same version key.  Partial aggregation collapses a hot
    ticker's many re-sends before the shuffle.
    """
    columns = columns or BAR_VALUES + ["sent_at", "msg_id"]
    dated = prices.where(F.col("date").isNotNull())
    return dated.groupBy("ticker", "date").agg(*_pick_bars(F.max_by, columns))


def first_published_bars(prices: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per (ticker, date) holding the earliest message's values."""
    columns = columns or BAR_VALUES + ["sent_at", "msg_id"]
    dated = prices.where(F.col("date").isNotNull())
    return dated.groupBy("ticker", "date").agg(*_pick_bars(F.min_by, columns))


def message_counts(prices: DataFrame) -> DataFrame:
    """Distinct messages per dated (ticker, date).

    Only the narrow (ticker, date, msg_id) projection is shuffled.  Copies
    are folded on all three columns, so even a ticker-day holding a large
    share of the feed spreads over many tasks; the per-day counts are then
    combined partially before their own small shuffle.
    """
    ids = prices.where(F.col("date").isNotNull()).select("ticker", "date", "msg_id")
    return (ids.distinct().groupBy("ticker", "date")
            .agg(F.count(F.lit(1)).alias("messages")))


def resolve_price_revisions(prices: DataFrame) -> DataFrame:
    """Current bar per (ticker, date) plus ``messages``, the number of
    distinct messages published for it.

    The bar values are picked by a partial aggregation that collapses a hot
    ticker's re-sends before the shuffle; the message count comes from the
    narrow id projection.  Both sides end hash-partitioned on
    (ticker, date), so their join adds no exchange.
    """
    bars = current_bars(prices)
    return bars.join(message_counts(prices), ["ticker", "date"])


def bar_rules() -> list[tuple[str, Column]]:
    """The rules of a bar by name, each true where it is broken."""
    c, lo, hi, v = F.col("close"), F.col("low"), F.col("high"), F.col("volume")
    return [
        ("null_date", F.col("date").isNull()),
        ("null_close", c.isNull()),
        ("null_volume", v.isNull()),
        ("nonpositive_close", c <= 0),
        ("negative_volume", v < 0),
        ("low_above_high", lo > hi),
        ("close_outside_range", lo.isNotNull() & hi.isNotNull() & ((c < lo) | (c > hi))),
    ]


def validate_daily_prices(prices: DataFrame) -> DataFrame:
    """One row per (message, rule broken).  Rules:

    ``null_date``, ``null_close``, ``null_volume``, ``nonpositive_close``,
    ``negative_volume``, ``low_above_high`` and ``close_outside_range``
    (close below low or above high, all three present).
    """
    broken = F.filter(
        F.array(*[F.when(cond, F.lit(name)) for name, cond in bar_rules()]),
        lambda r: r.isNotNull(),
    )
    # Rules are checked on raw rows; only failing rows are shuffled to drop
    # the copies of re-delivered messages.
    flagged = (prices.select("msg_id", "ticker", "date", "sent_at", broken.alias("rules"))
               .where(F.size("rules") > 0))
    # Copies are equal in every column, so a distinct over the whole row
    # folds them with a hash aggregation.
    return (flagged.select("msg_id", F.explode("rules").alias("rule"), "ticker", "date", "sent_at")
            .distinct())


def passing_messages(prices: DataFrame) -> DataFrame:
    """The messages that break none of the bar rules, passed on as delivered."""
    fails = reduce(or_, [F.coalesce(cond, F.lit(False)) for _, cond in bar_rules()])
    return prices.where(~fails)


def duplicate_price_messages(prices: DataFrame) -> DataFrame:
    """Messages delivered more than once, with the number of copies."""
    # Copies share ticker and date, so grouping on them too keeps one group
    # per message and the aggregation hash-based.
    return (prices.groupBy("msg_id", "ticker", "date")
            .agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1)
            .select("msg_id", "copies", "ticker", "date"))


def price_corrections(prices: DataFrame) -> DataFrame:
    """Per ticker-day published more than once: first and current message."""
    dated = prices.where(F.col("date").isNotNull())
    key = version_key()
    ends = dated.groupBy("ticker", "date").agg(
        F.min_by("sent_at", key).alias("first_sent_at"),
        F.max_by("sent_at", key).alias("current_sent_at"),
        F.min_by("close", key).alias("first_close"),
        F.max_by("close", key).alias("current_close"))
    counts = message_counts(prices).where(F.col("messages") >= 2)
    out = counts.join(ends, ["ticker", "date"])
    return out.select("ticker", "date", "messages", "first_sent_at", "current_sent_at",
                      "first_close", "current_close",
                      (~F.col("first_close").eqNullSafe(F.col("current_close")))
                      .alias("close_changed"))


def late_price_messages(prices: DataFrame, lateness: int = 3) -> DataFrame:
    """Messages published more than ``lateness`` days after their trade date began
    (00:00 UTC), with the delay in hours."""
    start = day_start_utc()
    delay = (F.unix_micros("sent_at") - F.unix_micros(start)) / F.lit(3_600_000_000.0)
    late = prices.where(F.col("date").isNotNull() & is_late(lateness))
    return (late.select("msg_id", "ticker", "date", "sent_at", delay.alias("delay_hours"))
            .distinct())


def day_start_utc(date: str = "date") -> Column:
    """00:00 UTC of the trade date, whatever the session time zone."""
    return F.timestamp_seconds(F.unix_date(F.col(date)).cast("long") * 86400)


def hour_start_utc(ts: str = "sent_at") -> Column:
    """The whole UTC hour containing ``ts``, whatever the session time zone."""
    return F.timestamp_seconds(F.floor(F.unix_micros(F.col(ts)) / 3_600_000_000) * 3600)


def is_late(lateness: int = 3) -> Column:
    """True for an undated message or one sent more than ``lateness`` times 24
    hours after its trade date began."""
    delay = F.unix_micros("sent_at") - F.unix_micros(day_start_utc())
    return F.col("date").isNull() | (delay > lateness * 86_400_000_000)


def bar_version_history(prices: DataFrame) -> DataFrame:
    """Every version of each daily bar with its period of validity.

    Messages of a ticker-day follow each other by ``sent_at``; of several sent
    at once the greatest ``msg_id`` counts.  One that changes no value opens no
    version.  The bars valid at a moment are the rows with ``valid_from`` up to
    it and ``valid_to`` after it or NULL.  All windows share one shuffle on
    ticker and date, which spreads a busy ticker over its days.
    """
    day = Window.partitionBy("ticker", "date")
    sent = day.orderBy("sent_at", "msg_id")
    following = F.lead("sent_at").over(sent)
    same = reduce(and_, [F.col(c).eqNullSafe(F.lag(c).over(sent)) for c in BAR_VALUES])
    messages = (prices.where(F.col("date").isNotNull())
                .withColumn("_last", following.isNull() | (following > F.col("sent_at")))
                .where("_last"))
    versions = (messages
                .withColumn("_opens", F.lag("msg_id").over(sent).isNull() | ~same)
                .where("_opens"))
    return versions.select(
        "ticker", "date", F.row_number().over(sent).alias("version"), *BAR_VALUES, "msg_id",
        F.col("sent_at").alias("valid_from"), F.lead("sent_at").over(sent).alias("valid_to"))


# DuckDB statements stating what the feed operators return, used as
# independent checks of the Spark plans.

CURRENT_BARS_CTE = """current_bars AS (
    SELECT ticker, date, open, close, adj_close, low, high, volume, sent_at, msg_id, messages
    FROM (SELECT *,
                 row_number() OVER (PARTITION BY ticker, date ORDER BY sent_at DESC, msg_id DESC) AS rn,
                 count(DISTINCT msg_id) OVER (PARTITION BY ticker, date) AS messages
          FROM daily_prices WHERE date IS NOT NULL)
    WHERE rn = 1)"""

RESOLVE_PRICE_REVISIONS_SQL = f"""WITH {CURRENT_BARS_CTE}
SELECT ticker, date, open, close, adj_close, low, high, volume, sent_at, msg_id, messages
FROM current_bars"""

VALIDATE_DAILY_PRICES_SQL = """WITH m AS (SELECT DISTINCT * FROM daily_prices),
rules AS (
    SELECT msg_id, 'null_date' AS rule, ticker, date, sent_at FROM m WHERE date IS NULL
    UNION ALL SELECT msg_id, 'null_close', ticker, date, sent_at FROM m WHERE close IS NULL
    UNION ALL SELECT msg_id, 'null_volume', ticker, date, sent_at FROM m WHERE volume IS NULL
    UNION ALL SELECT msg_id, 'nonpositive_close', ticker, date, sent_at FROM m WHERE close <= 0
    UNION ALL SELECT msg_id, 'negative_volume', ticker, date, sent_at FROM m WHERE volume < 0
    UNION ALL SELECT msg_id, 'low_above_high', ticker, date, sent_at FROM m WHERE low > high
    UNION ALL SELECT msg_id, 'close_outside_range', ticker, date, sent_at FROM m
        WHERE low IS NOT NULL AND high IS NOT NULL AND (close < low OR close > high))
SELECT msg_id, rule, ticker, date, sent_at FROM rules"""

DUPLICATE_PRICE_MESSAGES_SQL = """SELECT msg_id, count(*) AS copies, any_value(ticker) AS ticker,
       any_value(date) AS date
FROM daily_prices GROUP BY msg_id HAVING count(*) > 1"""

PRICE_CORRECTIONS_SQL = """WITH m AS (SELECT DISTINCT * FROM daily_prices WHERE date IS NOT NULL),
o AS (SELECT *,
        row_number() OVER (PARTITION BY ticker, date ORDER BY sent_at, msg_id) AS up,
        row_number() OVER (PARTITION BY ticker, date ORDER BY sent_at DESC, msg_id DESC) AS down,
        count(*) OVER (PARTITION BY ticker, date) AS messages
      FROM m)
SELECT f.ticker, f.date, f.messages, f.sent_at AS first_sent_at, l.sent_at AS current_sent_at,
       f.close AS first_close, l.close AS current_close,
       f.close IS DISTINCT FROM l.close AS close_changed
FROM o f JOIN o l ON f.ticker = l.ticker AND f.date = l.date AND l.down = 1
WHERE f.up = 1 AND f.messages >= 2"""

LATE_PRICE_MESSAGES_SQL = """SELECT DISTINCT msg_id, ticker, date, sent_at,
       (epoch_us(sent_at) - epoch_us(date::TIMESTAMP)) / 3600000000.0 AS delay_hours
FROM daily_prices
WHERE date IS NOT NULL
  AND epoch_us(sent_at) > epoch_us(date::TIMESTAMP) + 3 * 86400000000"""

BAR_VERSION_HISTORY_SQL = f"""WITH m AS (
    SELECT ticker, date, sent_at, max(msg_id) AS msg_id
    FROM daily_prices WHERE date IS NOT NULL GROUP BY ALL),
marked AS (
    SELECT d.*, ({', '.join(BAR_VALUES)}) AS bar,
           lag(({', '.join(BAR_VALUES)})) OVER w AS earlier, row_number() OVER w AS place
    FROM (SELECT DISTINCT * FROM daily_prices) d JOIN m USING (ticker, date, sent_at, msg_id)
    WINDOW w AS (PARTITION BY d.ticker, d.date ORDER BY d.sent_at))
SELECT ticker, date, CAST(row_number() OVER v AS INTEGER) AS version, {', '.join(BAR_VALUES)}, msg_id,
       sent_at AS valid_from, lead(sent_at) OVER v AS valid_to
FROM marked WHERE place = 1 OR bar IS DISTINCT FROM earlier
WINDOW v AS (PARTITION BY ticker, date ORDER BY sent_at)"""
