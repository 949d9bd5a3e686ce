"""Jobs read the raw feed a single time, the tables that they write on the way
included."""

import os

import pytest

from bourse.plans import jobs
from bourse.sources import sinks

#: Jobs that use the quotes or the stock-years several times.
JOBS = ["daily_quotes_with_year_change", "industry_leaders_greatest_ticker", "market_boundary_quotes",
        "next_year_direction_model", "sector_year_summary", "ticker_boundary_quotes", "ticker_rank_in_industry_year",
        "ticker_return_clusters", "ticker_year_market_anchored_change", "volume_spike_event_study"]


@pytest.fixture
def scans(spark, monkeypatch):
    """Counts the scans of the feed in the plans of written tables."""
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.maxMetadataStringLength": "2000"}
    before = {k: spark.conf.get(k) for k in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)

    def count(df):
        return df._jdf.queryExecution().executedPlan().toString().count("daily_prices.parquet")

    found, plain = [], sinks.write_table

    def write(df, path, partition_by=None):
        found.append(count(df))
        plain(df, path, partition_by)

    monkeypatch.setattr(sinks, "write_table", write)
    yield lambda df: sum(found) + count(df)
    for key, value in before.items():
        spark.conf.set(key, value)


@pytest.mark.parametrize("name", JOBS)
def test_feed_scans(spark, data_root, scans, name):
    assert scans(getattr(jobs, name)(spark, os.path.join(data_root, "sf0.001"))) <= 1


def test_scans_are_seen(spark, data_root, scans):
    folder = os.path.join(data_root, "sf0.001")
    assert scans(jobs.ticker_year_stats(spark, folder)) == 1
    assert scans(jobs.price_corrections(spark, folder)) == 2
