"""Models on invented listings and prices, file round trips, and plan
shape checks."""

import datetime as dt
import math
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from bourse import schemas
from bourse.operators import models, stats
from bourse.operators.listings import clean_listings
from bourse.plans import jobs
from bourse.sources import csv_files, quote_lines


def test_imputed_sector_follows_industry(spark):
    # Invented company listings.
    rows = [("A1", "NYSE", "Alpha Bank", "FINANCE", "BANKS"),
            ("A2", "NYSE", "Beta Bank", "FINANCE", "BANKS"),
            ("A3", "NASDAQ", "Gamma Chips", "TECHNOLOGY", "CHIPS"),
            ("A4", "NASDAQ", "Delta Soft", "TECHNOLOGY", "SOFTWARE"),
            ("U1", "NYSE", "Omega Bank", None, "BANKS"),
            ("U2", "NASDAQ", "Sigma Chips", "n/a", "CHIPS"),
            ("U3", "NASDAQ", "Kappa Soft Bank", "N/A", "")]
    clean = clean_listings(spark.createDataFrame(rows, schemas.LISTINGS))
    got = {r.ticker: r.predicted_sector for r in models.impute_missing_sectors(clean).collect()}
    assert got["U1"] == "FINANCE" and got["U2"] == "TECHNOLOGY"
    assert got["U3"] in {"FINANCE", "TECHNOLOGY"}


def _synthetic_quotes(spark, tickers=12, years=6):
    rows = []
    for t in range(tickers):
        up = t % 2 == 0
        for y in range(years):
            for m in range(1, 13):
                price = 10.0 + (m if up else 12 - m) + (t % 3) * 0.1
                rows.append((f"T{t:02d}", "", "S", "I", price, price - 0.5, price + 0.5,
                             1000.0 + t, dt.date(2010 + y, m, 15)))
    return spark.createDataFrame(rows, schemas.QUOTES)


def test_clusters_separate_rising_and_falling_profiles(spark):
    out = models.ticker_return_clusters(_synthetic_quotes(spark), k=2).collect()
    by_cluster = {}
    for r in out:
        by_cluster.setdefault(r.cluster, set()).add(int(r.ticker[1:]) % 2)
        assert r.distance >= 0 and not math.isnan(r.distance)
    assert sorted(map(sorted, by_cluster.values())) == [[0], [1]]


def test_direction_model_held_out_accuracy(spark):
    scored = models.next_year_direction_model(_synthetic_quotes(spark), test_years=2)
    splits = {r.split for r in scored.select("split").distinct().collect()}
    assert splits == {"train", "test", "unlabelled"}
    acc = models.held_out_accuracy(scored)
    assert acc is not None and acc >= 0.9


def test_quote_file_round_trip(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    back = jobs.export_quotes_csv(spark, folder)
    want = jobs.quotes(spark, folder)
    assert back.select("row_id").distinct().count() == back.count()
    cols = schemas.QUOTE_COLUMNS
    assert back.select(*cols).exceptAll(want.select(*cols)).count() == 0
    assert want.select(*cols).exceptAll(back.select(*cols)).count() == 0


def test_listing_csv_reads_by_header_name(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="csv-test-"), "listings.csv")
    with open(path, "w", encoding="utf-8") as f:
        # Invented listing lines, columns in a different order.
        f.write('name,ticker,sector,exchange,industry\n\n'
                '"Ål, ""Co""",AB,TECH,NYSE,"X, Y"\n'
                '" padded ",CD,,AMEX,Z\n\n')
    rows = {r.ticker: r for r in csv_files.read_listings_csv(spark, path).collect()}
    assert rows["AB"].name == 'Ål, "Co"' and rows["AB"].industry == "X, Y"
    assert rows["CD"].name == " padded " and rows["CD"].sector is None
    assert len(rows) == 2


def test_price_csv_types_values(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="csv-test-"), "prices.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write("ticker,open,close,adj_close,low,high,volume,date\n"
                "AB,1.5,abc,,1.0,2.0,900.0,2016-3-7\n"
                "AB,1.5,2.5,2.5,1.0,2.0,41177.0,2016-02-30\n")
    rows = csv_files.read_prices_csv(spark, path).orderBy("volume").collect()
    assert rows[0].close is None and rows[0].date == dt.date(2016, 3, 7)
    assert rows[1].volume == 41177.0 and rows[1].date is None


def test_ticker_years_plan_has_one_shuffle_and_no_python(spark, data_root):
    ty = jobs.ticker_year_stats(spark, os.path.join(data_root, "sf0.001"))
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = ty._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert "Python" not in plan
    assert "SortAggregate" not in plan
    assert "PushedFilters: [IsNotNull(date)]" in plan


def test_parser_plan_stays_in_the_jvm(spark, data_root):
    lines = spark.read.parquet(os.path.join(data_root, "sf0.001", "quote_lines.parquet"))
    plan = quote_lines.parse_quote_lines(lines)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Exchange" not in plan


def test_parser_takes_each_line_apart_once(spark, data_root):
    lines = spark.read.parquet(os.path.join(data_root, "sf0.001", "quote_lines.parquet"))
    plan = quote_lines.parse_quote_lines(lines)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("regexp_extract_all") == 1


def test_industry_year_totals_add_up(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    ty = jobs.ticker_years(spark, folder)
    iy = stats.industry_year_stats(ty)
    assert iy.agg(F.sum("tickers")).first()[0] == ty.count()


def test_published_reports_equal_the_single_jobs(spark, data_root):
    from bourse.plans import publish
    from tests.compare import rows_of, spark_rows
    folder = os.path.join(data_root, "sf0.001")
    out = os.path.join(tempfile.mkdtemp(prefix="publish-test-"), "run")
    manifest = {r.output: r.rows for r in publish.publish_reports(spark, folder, out).collect()}
    assert manifest["quotes"] == jobs.quotes(spark, folder).count()
    for name, job in (("sector_report", jobs.feed_sector_report),
                      ("ticker_report", jobs.feed_ticker_report)):
        written = spark.read.parquet(os.path.join(out, name))
        expected = job(spark, folder)
        assert rows_of(spark_rows(written), expected.columns) == rows_of(
            spark_rows(expected), expected.columns)
    text = spark.read.text(os.path.join(out, "sector_report_text")).count()
    assert text == manifest["sector_report_lines"]


def test_imputation_held_out_accuracy(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    if not os.path.isdir(folder):
        pytest.skip("no sf0.1 folder")
    clean = jobs.clean_listings(spark, folder).where(F.col("sector") != "").cache()
    held = F.abs(F.xxhash64("ticker")) % 5 == 0
    truth = {r.ticker: r.sector for r in clean.where(held).collect()}
    masked = clean.withColumn("sector", F.when(held, F.lit("")).otherwise(F.col("sector")))
    predicted = {r.ticker: r.predicted_sector
                 for r in models.impute_missing_sectors(masked).collect()}
    assert set(predicted) == set(truth)
    right = sum(predicted[t] == truth[t] for t in truth)
    majority = max(list(truth.values()).count(s) for s in set(truth.values()))
    assert right / len(truth) >= 0.8 and right >= majority


def test_models_accept_inputs_with_nothing_to_learn(spark):
    empty_quotes = spark.createDataFrame([], schemas.QUOTES)
    assert models.ticker_return_clusters(empty_quotes).count() == 0
    assert models.next_year_direction_model(empty_quotes).count() == 0
    # Invented listings, none with a sector.
    rows = [("U1", "NYSE", "Omega", None, "BANKS")]
    clean = clean_listings(spark.createDataFrame(rows, schemas.LISTINGS))
    got = models.impute_missing_sectors(clean).collect()
    assert [(r.ticker, r.predicted_sector) for r in got] == [("U1", None)]
