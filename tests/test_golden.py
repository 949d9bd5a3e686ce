"""Hand-worked results on a small invented price history.

The rows below are made up for the tests: company names, tickers and
prices are invented.  EEE has no prices, ZZZ has no listing, one AAA row
has no date, BBB starts mid-year and SERVICES is an industry label under
two sectors.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from bourse import schemas
from bourse.operators import quotes as quote_ops, stats, variants
from bourse.sources.quote_lines import parse_quote_lines

LISTINGS = [
    ("AAA", "NYSE", "ALPHA, INC.", "TECH", "CHIPS, BOARDS"),
    ("BBB", "NASDAQ", "BETA CORP", "TECH", "CHIPS, BOARDS"),
    ("CCC", "NYSE", "GAMMA CO", "TECH", "SERVICES"),
    ("DDD", "NYSE", "DELTA LTD", "ENERGY", "SERVICES"),
    ("EEE", "NYSE", "NO PRICES", "ENERGY", "OIL"),
]

BARS = [
    ("AAA", 10.0, 10.0, 9.5, 10.5, 900, "2016-01-04"),
    ("AAA", 12.0, 12.0, 10.25, 20.0, 1000, "2016-06-01"),
    ("AAA", 15.0, 15.0, 14.0, 16.0, 202, "2016-12-30"),
    ("AAA", 16.0, 16.0, 15.0, 17.0, 300, "2017-01-03"),
    ("AAA", 14.5, 14.25, 14.125, 15.5, 400, "2017-12-29"),
    ("AAA", 99.0, 99.0, 99.0, 99.0, 99, None),
    ("BBB", 4.0, 4.0, 3.5, 4.5, 950, "2016-03-01"),
    ("BBB", 8.0, 8.0, 7.5, 8.5, 700, "2016-12-30"),
    ("CCC", 20.0, 20.0, 19.0, 21.0, 30, "2016-01-04"),
    ("CCC", 25.0, 25.0, 24.0, 26.0, 40, "2016-12-30"),
    ("DDD", 24.0, 24.0, 23.0, 25.0, 500, "2016-01-04"),
    ("DDD", 23.0, 23.0, 22.0, 24.0, 70, "2016-12-30"),
    ("ZZZ", 2.0, 2.0, 1.5, 2.5, 0, "2017-05-05"),
]


@pytest.fixture(scope="module")
def inputs(spark):
    listings = spark.createDataFrame(LISTINGS, schemas.LISTINGS)
    rows = []
    for i, (t, o, c, lo, hi, v, d) in enumerate(BARS):
        date = dt.date.fromisoformat(d) if d else None
        rows.append((i + 1, t, o, c, c, lo, hi, float(v), date,
                     dt.datetime(2018, 1, 1, 12, 0, i)))
    prices = spark.createDataFrame(rows, schemas.DAILY_PRICES)
    return listings, prices


@pytest.fixture(scope="module")
def ty(inputs):
    listings, prices = inputs
    return stats.ticker_year_stats(quote_ops.prepare_quotes(listings, prices)).cache()


def test_quotes_drop_undated_and_blank_unlisted(inputs):
    q = quote_ops.prepare_quotes(*inputs)
    assert q.count() == 12
    zzz = q.where("ticker = 'ZZZ'").first()
    assert (zzz.name, zzz.sector, zzz.industry) == ("", "", "")
    assert q.where("ticker = 'AAA'").first().name == "ALPHA INC."


def test_ticker_years(ty):
    got = {(r.ticker, r.year): r for r in ty.collect()}
    assert len(got) == 6
    a16 = got[("AAA", 2016)]
    assert (a16.first_close, a16.last_close, a16.pct_change) == (10.0, 15.0, 50.0)
    assert (a16.min_low, a16.max_high, a16.peak_volume) == (9.5, 20.0, 1000.0)
    assert a16.avg_volume == pytest.approx(700.6666666, rel=1e-9)
    assert got[("AAA", 2017)].pct_change == pytest.approx(-10.9375)
    assert got[("DDD", 2016)].pct_change == pytest.approx(-4.1666666666)
    assert got[("ZZZ", 2017)].pct_change == 0.0


def test_industry_years_and_ranking(ty):
    iy = stats.industry_year_stats(ty)
    got = {(r.sector, r.industry, r.year): r for r in iy.collect()}
    chips16 = got[("TECH", "CHIPS BOARDS", 2016)]
    assert chips16.sum_close == 49.0 and chips16.sum_volume == 3752.0
    assert chips16.sum_peak_volume == 1950.0 and chips16.industry_change == 50.0
    assert (chips16.gainer_ticker, chips16.gainer_pct) == ("BBB", 100.0)
    assert (chips16.volume_ticker, chips16.volume_peak) == ("AAA", 1000.0)
    assert got[("", "", 2017)].volume_ticker == "ZZZ"
    ranking = {r.sector: (r.score, r.rank) for r in stats.sector_ranking(iy).collect()}
    assert ranking == {"ENERGY": (47.0, 1), "TECH": (45.0, 2), "": (2.0, 3)}


def test_alternative_readings(inputs, ty):
    q = quote_ops.prepare_quotes(*inputs)
    anchored = {(r.ticker, r.year): r.pct_change
                for r in variants.ticker_year_market_anchored_change(q).collect()}
    assert anchored[("BBB", 2016)] is None and anchored[("ZZZ", 2017)] is None
    high = {(r.ticker, r.year): r.high_at_max_low
            for r in variants.ticker_year_high_at_max_low(q).collect()}
    assert high[("AAA", 2016)] == 16.0
    across = variants.industry_leaders_across_sectors(
        variants.top_gainer_rows_by_industry(ty), variants.top_volume_rows_by_industry(q))
    assert across.where("industry = 'SERVICES'").count() == 0
    greatest = {(r.sector, r.industry, r.year): r.volume_ticker
                for r in variants.industry_leaders_greatest_ticker(ty).collect()}
    assert greatest[("TECH", "CHIPS BOARDS", 2016)] == "AAA"


def test_replicated_input_scales_only_sums(inputs):
    q = quote_ops.prepare_quotes(*inputs)
    once = {(r.ticker, r.year): r for r in stats.ticker_year_stats(q).collect()}
    twice = stats.yearly_stats(quote_ops.replicate_quotes(q, 2), ["ticker"], repeated_days=True)
    for r in twice.collect():
        base = once[(r.ticker, r.year)]
        assert r.sum_close == 2 * base.sum_close and r.days == 2 * base.days
        assert (r.pct_change, r.min_low, r.avg_volume) == (base.pct_change, base.min_low,
                                                           base.avg_volume)


def test_quote_lines_edge_cases(spark):
    # Invented file lines, some deliberately malformed.
    lines = [
        ",ticker,name,sector,industry,close,low,high,volume,date",
        "",
        "   ",
        '1,AB,"O\'NEIL, ""THE"" CO",TECH,"A, B",10.5,10,11,900.0,2016-3-7\r',
        "2,AB,X,TECH,A,abc,10,11,900.0,2016-03-08",
        "3,AB,X,TECH,A,10,10,11,900.0,2016-02-30",
        "x4,AB,X,TECH,A,10,10,11,900.0,2016-03-09",
        "5,AB,X,TECH,A,10,10,11,900.0",
        ",ticker,name,sector,industry,close,low,high,volume,date",
        "6,AB,,,,,,,,2016-03-10",
    ]
    df = spark.createDataFrame([(i, "f.csv", i + 1, s) for i, s in enumerate(lines)],
                               schemas.QUOTE_LINES)
    from bourse.sources.quote_lines import quote_line_rejects
    parsed = {r.row_id: r for r in parse_quote_lines(df).collect()}
    assert sorted(parsed) == [1, 2, 6]
    assert parsed[1].name == "O'NEIL, \"THE\" CO" and parsed[1].industry == "A, B"
    assert parsed[1].date == dt.date(2016, 3, 7) and parsed[1].close == 10.5
    assert parsed[2].close is None
    assert parsed[6].name == "" and parsed[6].volume is None
    reasons = {r.line_id: r.reason for r in quote_line_rejects(df).collect()}
    assert reasons == {5: "bad_date", 6: "bad_row_id", 7: "field_count"}


def test_clean_listings_words(spark):
    rows = [("NA", "NYSE", "N/A", "n/a", "SERVICES, OTHER"),
            ("NA", "NYSE", "N/A", "n/a", "SERVICES, OTHER"),
            ("QQ", "AMEX", " Spaced, Name ", "NULL ", None)]
    from bourse.operators.listings import clean_listings
    got = {r.ticker: r for r in clean_listings(spark.createDataFrame(rows, schemas.LISTINGS))
           .collect()}
    assert len(got) == 2
    assert (got["NA"].name, got["NA"].sector, got["NA"].industry) == ("", "", "SERVICES OTHER")
    assert (got["QQ"].name, got["QQ"].sector, got["QQ"].industry) == (" Spaced Name ", "NULL ", "")


def test_zero_first_close_never_gains(spark):
    rows = [("A", "", "S", "I", 0.0, 0.0, 1.0, 1.0, dt.date(2016, 1, 4)),
            ("A", "", "S", "I", 5.0, 4.0, 6.0, 1.0, dt.date(2016, 2, 4)),
            ("B", "", "S", "I", 10.0, 9.0, 11.0, 1.0, dt.date(2016, 1, 4)),
            ("B", "", "S", "I", 9.0, 8.0, 10.0, 1.0, dt.date(2016, 2, 4))]
    q = spark.createDataFrame(rows, schemas.QUOTES)
    ty = stats.ticker_year_stats(q)
    assert {r.ticker: r.pct_change for r in ty.collect()}["A"] is None
    assert stats.industry_year_stats(ty).first().gainer_ticker == "B"
    assert q.select(F.lit(1)).count() == 4


def _quotes(spark, rows):
    # Invented quotes: (ticker, sector, industry, close, volume, date).
    return spark.createDataFrame(
        [(t, "", s, i, c, c, c, v, dt.date.fromisoformat(d)) for t, s, i, c, v, d in rows],
        schemas.QUOTES)


def test_ties_go_to_smallest_ticker_and_rows_keep_both(spark):
    q = _quotes(spark, [
        ("BBB", "S", "I", 10.0, 50.0, "2016-01-04"), ("BBB", "S", "I", 20.0, 50.0, "2016-12-30"),
        ("AAA", "S", "I", 5.0, 50.0, "2016-01-04"), ("AAA", "S", "I", 10.0, 10.0, "2016-12-30")])
    ty = stats.ticker_year_stats(q)
    iy = stats.industry_year_stats(ty).first()
    assert (iy.gainer_ticker, iy.volume_ticker) == ("AAA", "AAA")
    greatest = variants.industry_leaders_greatest_ticker(ty).first()
    assert (greatest.gainer_ticker, greatest.volume_ticker) == ("BBB", "BBB")
    assert variants.top_gainer_rows_by_industry(ty).count() == 2
    assert variants.top_volume_rows_by_industry(q).count() == 3


def test_equal_scores_rank_by_sector_name(spark):
    q = _quotes(spark, [("X1", "ZED", "I", 7.0, 1.0, "2016-01-04"),
                        ("X2", "ALPHA", "J", 7.0, 1.0, "2016-01-04")])
    ranking = stats.sector_ranking(stats.industry_year_stats(stats.ticker_year_stats(q)))
    assert [(r.sector, r.rank) for r in ranking.orderBy("rank").collect()] == [
        ("ALPHA", 1), ("ZED", 2)]
