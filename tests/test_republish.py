"""The published industry report as messages arrive, runs fail and are repeated."""

import datetime as dt

import pytest

from bourse import schemas
from bourse.operators import quotes, stats
from bourse.plans import republish

UTC = dt.timezone.utc
LISTINGS = [("AA", "N", "A", "TECH", "CHIPS"), ("BB", "N", "B", "TECH", "CHIPS"), ("CC", "N", "C", "TECH", "DISKS")]


def message(i, ticker, date, close, sent, volume=10.0):
    return (i, ticker, close, close, close, close, close, volume, date and dt.date(*date), dt.datetime(*sent, tzinfo=UTC))


#: Made-up feed: a first year, then a correction of it, a new year and an undated message.
FIRST = [message(1, "AA", (2014, 1, 2), 10.0, (2014, 1, 2)), message(2, "AA", (2014, 5, 2), 12.0, (2014, 5, 2)),
         message(3, "BB", (2014, 1, 2), 5.0, (2014, 1, 2)), message(4, "CC", (2014, 1, 2), 7.0, (2014, 1, 2)),
         message(5, "CC", (2013, 1, 2), 7.0, (2013, 1, 2))]
LATER = [message(6, "BB", (2014, 5, 2), 9.0, (2015, 2, 1)), message(7, "CC", (2015, 1, 2), 8.0, (2015, 1, 2)),
         message(8, "CC", None, 8.0, (2015, 1, 3)), message(4, "CC", (2014, 1, 2), 7.0, (2014, 1, 2))]


@pytest.fixture
def feed(spark):
    listings = spark.createDataFrame(LISTINGS, schemas.LISTINGS)
    return (listings, *[spark.createDataFrame(rows, schemas.DAILY_PRICES) for rows in (FIRST, LATER)])


def rebuilt(listings, prices):
    return sorted(stats.industry_year_stats(stats.ticker_year_stats(quotes.prepare_quotes(listings, prices))).collect())


def test_only_touched_lines_are_published_again(spark, feed, tmp_path):
    listings, first, later = feed
    report, everything = str(tmp_path / "report"), first.union(later)
    added = republish.republish(spark, report, listings, first, first)
    assert {(r.industry, r.year, r.change) for r in added.collect()} == {
        ("CHIPS", 2014, "added"), ("DISKS", 2014, "added"), ("DISKS", 2013, "added")}
    changes = {(r.industry, r.year): r for r in republish.republish(spark, report, listings, everything, later).collect()}
    assert changes.keys() == {("CHIPS", 2014), ("DISKS", 2015)}
    chips, disks = changes["CHIPS", 2014], changes["DISKS", 2015]
    assert (chips.change, chips.old_sum_close, chips.new_sum_close) == ("changed", 27.0, 36.0)
    assert (chips.old_gainer_ticker, chips.new_gainer_ticker) == ("AA", "BB")
    assert (disks.change, disks.old_sum_close, disks.new_sum_close) == ("added", None, 8.0)
    assert sorted(republish.read_published(spark, report).collect()) == rebuilt(listings, everything)
    folders = republish.published_years(spark, report)
    assert folders["2013"] != folders["2014"] == folders["2015"]
    assert republish.republish(spark, report, listings, everything, later).count() == 0
    assert sorted(republish.read_published(spark, report).collect()) == rebuilt(listings, everything)


def test_a_run_that_dies_before_the_switch_is_repeated(spark, feed, tmp_path, monkeypatch):
    listings, first, later = feed
    report, everything = str(tmp_path / "report"), first.union(later)
    republish.republish(spark, report, listings, first, first)

    def die(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch:
        patch.setattr(republish, "publish", die)
        with pytest.raises(KeyboardInterrupt):
            republish.republish(spark, report, listings, everything, later)
    assert sorted(republish.read_published(spark, report).collect()) == rebuilt(listings, first)
    assert republish.republish(spark, report, listings, everything, later).count() == 2
    assert sorted(republish.read_published(spark, report).collect()) == rebuilt(listings, everything)


def test_nothing_arrived(spark, feed, tmp_path):
    listings, first, _ = feed
    nothing = first.limit(0)
    assert republish.republish(spark, str(tmp_path / "report"), listings, first, nothing).count() == 0
    assert republish.read_published(spark, str(tmp_path / "report")).count() == 0
