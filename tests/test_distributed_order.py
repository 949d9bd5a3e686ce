"""Order-dependent operators checked against brute force in pandas, on
invented rows that include a hot group holding most of the rows."""

import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from bourse.operators.grouped import dense_value_ranks, exact_median, top_k_per_group
from bourse.operators.quotes import quote_prefix, with_offsets
from bourse import schemas


@pytest.fixture(scope="module")
def scores(spark):
    rng = random.Random(5)
    rows = []
    for i in range(3000):
        group = "hot" if i % 3 else f"g{i % 7}"
        value = None if i % 41 == 0 else float(rng.randint(0, 50))
        rows.append((group, f"t{i:05d}", value))
    df = spark.createDataFrame(rows, "grp string, ticker string, value double").repartition(6)
    return df, pd.DataFrame(rows, columns=["grp", "ticker", "value"])


def test_ranks_match_brute_force(spark, scores):
    df, pdf = scores
    spark.conf.set("spark.sql.shuffle.partitions", "5")
    got = {r.ticker: (r.rank, r.members)
           for r in dense_value_ranks(df, ["grp"], "value").collect()}
    for grp, part in pdf.groupby("grp"):
        for row in part.itertuples():
            want = None if pd.isna(row.value) else 1 + int((part.value > row.value).sum())
            assert got[row.ticker] == (want, len(part))


def test_top_k_matches_brute_force(spark, scores):
    df, pdf = scores
    ordered = [F.col("value").desc(), F.col("ticker").asc()]
    got = top_k_per_group(df.where("value IS NOT NULL"), ["grp"], ordered, 5)
    got = {(r.grp, r.position): r.ticker for r in got.collect()}
    want = {}
    for grp, part in pdf.dropna().groupby("grp"):
        part = part.sort_values(["value", "ticker"], ascending=[False, True]).head(5)
        for pos, t in enumerate(part.ticker, 1):
            want[(grp, pos)] = t
    assert got == want


def test_median_matches_pandas(spark, scores):
    df, pdf = scores
    got = {r.grp: r.median for r in exact_median(df, ["grp"], "value").collect()}
    want = pdf.dropna().groupby("grp").value.median().to_dict()
    assert got == pytest.approx(want)


def test_positions_cover_every_row_once(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5000).alias("k")).repartition(7)
    got = with_offsets(df, ["k"]).select("k", "position").collect()
    assert sorted((r.k, r.position) for r in got) == [(k, k) for k in range(5000)]


def test_prefix_is_a_prefix(spark):
    import datetime as dt
    rows = [(f"T{t}", "", "", "", 1.0, 1.0, 1.0, 1.0, dt.date(2016, 1, 1) + dt.timedelta(days=d))
            for t in range(9) for d in range(30 + t)]
    q = spark.createDataFrame(rows, schemas.QUOTES).repartition(4)
    for divisor in (5, 2):
        kept = sorted((r.ticker, r.date) for r in quote_prefix(q, divisor).collect())
        everything = sorted((r[0], r[8]) for r in rows)
        assert kept == everything[: len(rows) // divisor]


def test_results_do_not_depend_on_partitioning(spark, data_root):
    import os
    from bourse.operators import quotes as quote_ops, stats
    from bourse.sources import tables
    from tests.compare import rows_of, spark_rows
    folder = os.path.join(data_root, "odd")
    if not os.path.isdir(folder):
        folder = os.path.join(data_root, "sf0.001")
    listings = tables.read_listings(spark, folder)
    prices = tables.read_daily_prices(spark, folder)
    results = []
    for parts in (1, 7):
        shuffled = prices.repartition(parts, "msg_id").sortWithinPartitions(F.rand(parts))
        iy = stats.industry_year_stats(stats.ticker_year_stats(
            quote_ops.prepare_quotes(listings.repartition(parts), shuffled)))
        results.append(rows_of(spark_rows(iy), iy.columns))
    assert results[0] == results[1]
