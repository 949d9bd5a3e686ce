"""Row positions when range boundaries are sampled coarsely, recovery of an
interrupted merge, and clauses of the feed and file rules on invented rows."""

import datetime as dt
import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from bourse import schemas
from bourse.operators import feed, series, upsert
from bourse.operators.grouped import offsets_within_groups
from bourse.operators.quotes import quote_prefix
from bourse.sources.quote_lines import classify_quote_lines


@pytest.fixture
def coarse_ranges(spark):
    """Few samples per partition: planning a range twice then gives different
    boundaries."""
    settings = {"spark.sql.execution.rangeExchange.sampleSizePerPartition": "2",
                "spark.sql.adaptive.coalescePartitions.enabled": "false",
                "spark.sql.shuffle.partitions": "8"}
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.set(k, v)


def _quotes(spark, n):
    day = F.date_add(F.lit(dt.date(2010, 1, 1)), (F.col("id") % 1000).cast("int"))
    return spark.range(n, numPartitions=8).select(
        F.format_string("T%04d", F.floor(F.col("id") / 1000)).alias("ticker"), F.lit("n").alias("name"),
        F.lit("s").alias("sector"), F.lit("i").alias("industry"),
        *[F.rand(7).alias(c) for c in ("close", "low", "high", "volume")], day.alias("date")
    ).orderBy(F.rand(3))


def test_prefix_keeps_exactly_its_share(spark, coarse_ranges):
    kept = quote_prefix(_quotes(spark, 20_000), 2)
    assert kept.count() == 10_000
    assert kept.agg(F.max("ticker")).first()[0] == "T0009"


def test_offsets_within_a_hot_group(spark, coarse_ranges):
    df = spark.range(9000, numPartitions=6).select(
        F.when(F.col("id") % 3 > 0, "hot").otherwise("cold").alias("g"), "id", F.lit("x" * 50).alias("extra"))
    placed = offsets_within_groups(df, ["g"], [F.col("id")], total="n")
    assert placed.groupBy("g").agg(F.min("offset"), F.max("offset"), F.countDistinct("offset"),
                                   F.max("n")).orderBy("g").collect() == [
        ("cold", 0, 2999, 3000, 3000), ("hot", 0, 5999, 6000, 6000)]


def test_merge_recovers_a_month_lost_while_swapping(spark):
    at = dt.datetime(2016, 1, 4, 20)
    rows = [(i, "AAA", 1.0, 10.0 + i, 1.0, 9.0, 50.0, 5.0, dt.date(2016, 1 + i % 3, 5),
             at + dt.timedelta(days=40 * i)) for i in range(9)]
    listings = spark.createDataFrame([("AAA", "NYSE", "A", "TECH", "CHIPS")], schemas.LISTINGS)
    prices = spark.createDataFrame(rows, schemas.DAILY_PRICES)
    root = tempfile.mkdtemp(prefix="merge-test-")
    table, staging = os.path.join(root, "table"), os.path.join(root, "staging")
    upsert.write_quotes_table(spark, listings, prices.where("msg_id < 6"), table)
    batch = prices.where("msg_id = 6")
    upsert.merge_batch(spark, table, listings, batch, staging)
    # The state of a job that died after deleting a month and before renaming.
    shutil.rmtree(os.path.join(table, "month=2016-01-01"))
    upsert.merge_batch(spark, table, listings, batch, staging)
    rebuilt = upsert.versioned_quotes(listings, prices.where("msg_id < 7"))
    assert sorted(upsert.read_quotes_table(spark, table).collect()) == sorted(rebuilt.collect())


def test_very_long_quoted_fields_and_many_commas(spark):
    name = "x" * 100_000
    lines = [f'1,ABCDE,"{name}",S,I,1.5,1,2,10.0,2014-03-07', f'2,ABCDE,"{name},S,I,1.5,1,2,10.0,2014-03-07',
             "," * 50_000, "3,ABCDE," + '"' + '""' * 50_000 + '"' + ",S,I,NaN,inf,1d,1e3,2014-3-7"]
    df = spark.createDataFrame([(i, "f", i, x) for i, x in enumerate(lines)], schemas.QUOTE_LINES)
    got = {r.line_id: r for r in classify_quote_lines(df).collect()}
    assert [got[i].outcome for i in range(4)] == ["accepted", "field_count", "header", "accepted"]
    assert got[0].name == name and got[3].name == '"' * 50_000
    assert (got[3].close, got[3].low, got[3].high, got[3].volume) == (None, None, None, 1000.0)


def test_market_beta_of_a_stock_without_movement(spark):
    days = [dt.date(2015, 1, d) for d in (5, 6, 7, 8)]
    rows = [("HALT", d, 0.0) for d in days] + [("MOVE", d, r) for d, r in zip(days, (1.0, -2.0, 3.0, 0.5))]
    got = {r.ticker: r for r in series.ticker_market_beta(
        spark.createDataFrame(rows, "ticker string, date date, daily_return double")).collect()}
    assert got["HALT"].correlation is None and got["HALT"].beta == 0
    assert got["MOVE"].correlation == pytest.approx(1) and got["MOVE"].beta == pytest.approx(2)


def test_range_rule_needs_both_bounds(spark):
    day, sent = dt.date(2015, 1, 5), dt.datetime(2015, 1, 5, 21)
    bars = [(1, "A", 1.0, 5.0, 5.0, 6.0, None, 1.0, day, sent), (2, "A", 1.0, 5.0, 5.0, None, 4.0, 1.0, day, sent),
            (3, "A", 1.0, 5.0, 5.0, 6.0, 7.0, 1.0, day, sent), (4, "A", 1.0, 5.0, 5.0, 4.0, 7.0, 1.0, day, sent)]
    prices = spark.createDataFrame(bars, schemas.DAILY_PRICES)
    assert [(r.msg_id, r.rule) for r in feed.validate_daily_prices(prices).collect()] == [(3, "close_outside_range")]
    assert sorted(r.msg_id for r in feed.passing_messages(prices).collect()) == [1, 2, 4]
