"""Approximate summaries stay within their stated error bounds against
exact answers computed by DuckDB."""

import os

import pytest

from bourse.operators import series
from bourse.operators.quotes import BASE_CTES
from bourse.plans import jobs
from tests.compare import duckdb_frame


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


def test_distinct_tickers_within_five_percent(spark, folder):
    got = {(r.sector, r.year): r.approx_tickers
           for r in jobs.approx_distinct_tickers_sector_year(spark, folder).collect()}
    exact = duckdb_frame(f"""WITH {BASE_CTES}
SELECT sector, CAST(year(date) AS INTEGER) AS year, count(DISTINCT ticker) AS n
FROM quotes GROUP BY ALL""", folder)
    assert len(got) == len(exact)
    for r in exact.itertuples():
        assert abs(got[(r.sector, r.year)] - r.n) <= 0.05 * r.n


def _within_rank(values, picked, q):
    values = sorted(values)
    n = len(values)
    positions = [i + 1 for i, v in enumerate(values) if v == picked]
    return positions and any(abs(p - q * n) <= 0.01 * n + 1 for p in positions)


def test_volume_quantiles_are_near_their_ranks(spark, folder):
    got = jobs.approx_volume_quantiles_industry_year(spark, folder).collect()
    rows = duckdb_frame(f"""WITH {BASE_CTES}
SELECT sector, industry, CAST(year(date) AS INTEGER) AS year, volume FROM quotes
WHERE volume IS NOT NULL""", folder)
    groups = rows.groupby(["sector", "industry", "year"]).volume.apply(list).to_dict()
    assert len(got) == len(groups)
    for r in got:
        values = groups[(r.sector, r.industry, r.year)]
        assert _within_rank(values, r.p50_volume, 0.5)
        assert _within_rank(values, r.p90_volume, 0.9)


def test_return_quantiles_are_near_their_ranks(spark, folder):
    got = jobs.approx_return_quantiles_year(spark, folder).collect()
    rows = duckdb_frame(f"""WITH {BASE_CTES}, {series.RETURNS_CTE}
SELECT CAST(year(date) AS INTEGER) AS year, daily_return FROM returns
WHERE daily_return IS NOT NULL""", folder)
    groups = rows.groupby("year").daily_return.apply(list).to_dict()
    for r in got:
        values = groups[r.year]
        for picked, q in ((r.p01, 0.01), (r.p50, 0.5), (r.p99, 0.99)):
            assert _within_rank(values, picked, q)
