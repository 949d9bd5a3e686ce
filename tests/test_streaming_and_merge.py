"""Streaming jobs and the quotes merge: restarts resume exactly and reruns
change nothing.  The feed rows are invented for the tests."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from bourse import schemas
from bourse.operators import feed, upsert
from bourse.streaming import feed as stream_jobs


def _messages():
    rows = []
    base = dt.datetime(2016, 1, 4, 20, 0, 0)
    msg = 0
    for day in range(6):
        date = dt.date(2016, 1, 4) + dt.timedelta(days=day)
        for ticker in ("AAA", "BBB", "QZX"):
            for version in range(3 if ticker == "QZX" else 1):
                msg += 1
                sent = base + dt.timedelta(days=day, minutes=version)
                rows.append((msg, ticker, 10.0, 10.0 + version + day, None, 9.0, 12.0,
                             100.0 * (version + 1), date, sent))
    # A correction a year later, a re-delivered copy, an undated message.
    rows.append((999, "AAA", 10.0, 55.0, None, 9.0, 60.0, 1.0, dt.date(2016, 1, 5),
                 dt.datetime(2017, 1, 5)))
    rows.append(rows[0])
    rows.append((1000, "BBB", 1.0, 1.0, None, 1.0, 1.0, 1.0, None, dt.datetime(2016, 2, 1)))
    return rows


def _land(spark, rows, folder, parts):
    df = spark.createDataFrame(rows, schemas.DAILY_PRICES)
    df.repartition(parts).write.mode("append").parquet(folder)


def test_current_bars_survive_a_restart(spark):
    rows = _messages()
    root = tempfile.mkdtemp(prefix="stream-test-")
    landing, table, checkpoint = (os.path.join(root, n) for n in ("in", "table", "cp"))
    _land(spark, rows[: len(rows) // 2], landing, 3)
    stream_jobs.start_current_bars(stream_jobs.feed_stream(spark, landing, 1), table,
                                   checkpoint).awaitTermination()
    _land(spark, rows[len(rows) // 2:] + rows[:4], landing, 2)
    stream_jobs.start_current_bars(stream_jobs.feed_stream(spark, landing, 1), table,
                                   checkpoint).awaitTermination()
    got = {(r.ticker, r.date): (r.close, r.msg_id)
           for r in stream_jobs.read_current_bars(spark, table).collect()}
    want = {(r.ticker, r.date): (r.close, r.msg_id)
            for r in feed.current_bars(spark.createDataFrame(rows, schemas.DAILY_PRICES))
            .collect()}
    assert got == want
    assert got[("AAA", dt.date(2016, 1, 5))] == (55.0, 999)


def test_routing_breadth_and_arrivals_survive_a_restart(spark):
    rows = _messages()
    root = tempfile.mkdtemp(prefix="stream-test-")
    landing, routed, bars, breadth, hours = (os.path.join(root, n) for n in ("in", "routed", "bars", "breadth", "hours"))

    def run():
        for start, tables in ((stream_jobs.start_late_quarantine, [routed]), (stream_jobs.start_daily_breadth, [bars, breadth]),
                              (stream_jobs.start_feed_arrivals, [hours])):
            start(stream_jobs.feed_stream(spark, landing, 1), *tables, f"{tables[-1]}-cp").awaitTermination()

    _land(spark, rows[-1:], landing, 1)  # only an undated message at first
    run()
    _land(spark, rows[:15], landing, 2)
    run()
    _land(spark, rows[15:-1] + rows[:3], landing, 2)
    run()
    run()  # nothing new
    got = stream_jobs.read_routed(spark, routed).collect()
    routes = {r.msg_id: r.route for r in got}
    assert len(got) == len(routes) == len({r[0] for r in rows})
    assert routes[999] == "late" and routes[1000] == "late" and routes[1] == "on_time"
    current = feed.current_bars(spark.createDataFrame(rows, schemas.DAILY_PRICES))
    assert sorted(stream_jobs.read_daily_breadth(spark, breadth).collect()) == sorted(stream_jobs.daily_breadth(current).collect())
    delivered = rows + rows[:3]
    by_hour = {r.hour_start: r for r in stream_jobs.hourly_arrivals(spark, hours).collect()}
    assert sum(r.rows for r in by_hour.values()) == len(delivered)
    assert sum(r.messages for r in by_hour.values()) == len({r[0] for r in rows})
    assert sum(r.redelivered for r in by_hour.values()) == len(delivered) - len({r[0] for r in rows})
    assert sum(r.late for r in by_hour.values()) == 2


def test_a_late_batch_reads_only_the_months_it_touches(spark, monkeypatch):
    rows = [(i, "AAA", 1.0, float(i), None, 1.0, 9.0, 5.0, dt.date(2015 + i // 12, 1 + i % 12, 5),
             dt.datetime(2015 + i // 12, 1 + i % 12, 6)) for i in range(24)]
    root = tempfile.mkdtemp(prefix="stream-test-")
    landing, bars, stats_dir, checkpoint = (os.path.join(root, n) for n in ("in", "bars", "stats", "cp"))
    read, plain = [], stream_jobs.latest_rows

    def latest_rows(df, keys, order=None):
        read.append(df.count())
        return plain(df, keys, order)

    def run():
        stream_jobs.start_ticker_year_stats(stream_jobs.feed_stream(spark, landing), bars, stats_dir, checkpoint).awaitTermination()

    _land(spark, rows, landing, 1)
    run()
    monkeypatch.setattr(stream_jobs, "latest_rows", latest_rows)
    _land(spark, [(99, "AAA", 1.0, 50.0, None, 1.0, 9.0, 5.0, dt.date(2015, 12, 5), dt.datetime(2018, 1, 1))], landing, 1)
    run()
    assert read == [2, 13]  # both versions of one bar, then the months of one year
    got = {r.year: (r.first_close, r.last_close) for r in stream_jobs.read_ticker_year_stats(spark, stats_dir).collect()}
    assert got == {2015: (0.0, 50.0), 2016: (12.0, 23.0)}


def test_merge_equals_rebuild_and_is_idempotent(spark):
    rows = _messages()
    listings = spark.createDataFrame([("AAA", "NYSE", "A, INC", "TECH", "CHIPS")], schemas.LISTINGS)
    prices = spark.createDataFrame(rows, schemas.DAILY_PRICES)
    cut = dt.datetime(2016, 1, 7)
    root = tempfile.mkdtemp(prefix="merge-test-")
    table = os.path.join(root, "table")
    upsert.write_quotes_table(spark, listings, prices.where(F.col("sent_at") <= cut), table)
    batch = prices.where(F.col("sent_at") > cut)
    upsert.merge_batch(spark, table, listings, batch, os.path.join(root, "s1"))
    first = sorted(upsert.read_quotes_table(spark, table).collect())
    upsert.merge_batch(spark, table, listings, batch, os.path.join(root, "s2"))
    assert sorted(upsert.read_quotes_table(spark, table).collect()) == first
    rebuilt = sorted(upsert.versioned_quotes(listings, prices).collect())
    assert first == rebuilt


def _captured_joins(spark, monkeypatch, module, name, run):
    """Runs ``run`` as for tables too large to broadcast; plans of what ``name`` was given."""
    plans, plain = [], getattr(module, name)

    def capture(df, *args):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return plain(df, *args)

    monkeypatch.setattr(module, name, capture)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        run()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    return plans


def test_a_merge_does_not_shuffle_the_table_by_month(spark, monkeypatch):
    listings = spark.createDataFrame([("AAA", "NYSE", "A, INC", "TECH", "CHIPS")], schemas.LISTINGS)
    prices = spark.createDataFrame(_messages(), schemas.DAILY_PRICES)
    root = tempfile.mkdtemp(prefix="merge-test-")
    table = os.path.join(root, "table")
    upsert.write_quotes_table(spark, listings, prices, table)
    plans = _captured_joins(spark, monkeypatch, upsert, "merge_versions",
                            lambda: upsert.merge_batch(spark, table, listings, prices, os.path.join(root, "s")))
    assert len(plans) == 1 and "BroadcastHashJoin [month" in plans[0]


def test_a_merge_compares_versions_once_per_row(spark):
    day, at = dt.date(2016, 1, 4), dt.datetime(2016, 1, 4, 20)
    old = [("AAA", day, "A", "S", "I", 1.0, 1.0, 1.0, 5.0, at, 1), (None, day, "N", "S", "I", 2.0, 2.0, 2.0, 5.0, at, 2),
           ("BBB", day, "B", "S", "I", 3.0, 3.0, 3.0, 5.0, None, 3), ("CCC", day, "C", "S", "I", 4.0, 4.0, 4.0, 5.0, at, 9)]
    new = [("AAA", day, None, "", "I", None, 1.5, 1.5, 6.0, at, 4), (None, day, "M", "S", "I", 2.5, 2.5, 2.5, 6.0, at, 5),
           ("CCC", day, "D", "S", "I", 4.5, 4.5, 4.5, 6.0, at, 8), ("CCC", day, "D", "S", "I", 4.5, 4.5, 4.5, 6.0, at, 8)]
    schema = ("ticker string, date date, name string, sector string, industry string, close double, low double, "
              "high double, volume double, sent_at timestamp, msg_id long")
    merged = upsert.merge_versions(spark.createDataFrame(old, schema), spark.createDataFrame(new, schema))
    # The later row as a whole, its missing values too; a row without a version has no values.
    assert {tuple(r) for r in merged.select(*upsert.VERSIONED_COLUMNS).collect()} == {
        new[0], new[1], ("BBB", day, *[None] * 9), old[3]}
    assert merged._jdf.queryExecution().executedPlan().toString().count("partial_max_by(") == 1


def test_breadth_does_not_shuffle_the_log_by_date(spark, monkeypatch):
    root = tempfile.mkdtemp(prefix="stream-test-")
    landing, bars, breadth, checkpoint = (os.path.join(root, n) for n in ("in", "bars", "breadth", "cp"))
    _land(spark, _messages(), landing, 1)
    plans = _captured_joins(spark, monkeypatch, stream_jobs, "latest_rows", lambda: stream_jobs.start_daily_breadth(
        stream_jobs.feed_stream(spark, landing), bars, breadth, checkpoint).awaitTermination())
    assert len(plans) == 1 and "BroadcastHashJoin [month" in plans[0]


def test_logged_bars_are_not_held_before_the_shuffle(spark):
    table = os.path.join(tempfile.mkdtemp(prefix="stream-test-"), "table")
    bars = feed.current_bars(spark.createDataFrame(_messages(), schemas.DAILY_PRICES), stream_jobs.BAR_COLUMNS)
    stream_jobs.write_batch(bars, table, 0)
    plan = stream_jobs.read_current_bars(spark, table)._jdf.queryExecution().executedPlan().toString()
    _, exchange, before = plan.partition("Exchange hashpartitioning")
    assert exchange and "Scan parquet" in before
    assert "Aggregate" not in before and "Sort" not in before and "WindowGroupLimit" not in before


def test_yearly_stats_shuffle_the_log_once(spark, monkeypatch):
    root = tempfile.mkdtemp(prefix="stream-test-")
    landing, bars, stats_dir, checkpoint = (os.path.join(root, n) for n in ("in", "bars", "stats", "cp"))
    _land(spark, _messages(), landing, 1)
    plans = _captured_joins(spark, monkeypatch, stream_jobs, "write_batch", lambda: stream_jobs.start_ticker_year_stats(
        stream_jobs.feed_stream(spark, landing), bars, stats_dir, checkpoint).awaitTermination())
    assert len(plans) == 3  # bars, months and years; the last two are summed up from a log
    for plan in plans[1:]:
        after, join, _ = plan.partition("SortMergeJoin")
        assert join and "Exchange" not in after


def test_a_batch_writes_one_file_per_month(spark):
    rows = [(i, f"T{i % 50}", 1.0, float(i), None, 1.0, 9.0, 5.0, dt.date(2015, 1 + i % 3, 1 + i // 150), dt.datetime(2016, 1, 1))
            for i in range(3000)]
    root = tempfile.mkdtemp(prefix="stream-test-")
    small = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(small, "false")  # as with a batch too large for one task
    try:
        stream_jobs.log_bars(spark.createDataFrame(rows, schemas.DAILY_PRICES), root, 0)
    finally:
        spark.conf.set(small, "true")
    months = [os.listdir(os.path.join(root, m, "batch_id=0")) for m in os.listdir(root) if m.startswith("month=")]
    assert [sum(f.endswith(".parquet") for f in files) for files in months] == [1, 1, 1]


def test_a_merge_writes_one_file_per_month(spark):
    rows = [(i, f"T{i % 50}", 1.0, float(i), None, 1.0, 9.0, 5.0, dt.date(2015, 1 + i % 3, 1 + i // 150), dt.datetime(2016, 1, 1 + i % 2))
            for i in range(3000)]
    listings = spark.createDataFrame([("T1", "NYSE", "A", "TECH", "CHIPS")], schemas.LISTINGS)
    prices = spark.createDataFrame(rows, schemas.DAILY_PRICES)
    table = os.path.join(tempfile.mkdtemp(prefix="merge-test-"), "table")

    def files():
        return {m: sum(f.endswith(".parquet") for f in os.listdir(os.path.join(table, m))) for m in os.listdir(table) if m.startswith("month=")}

    small = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(small, "false")  # as with a table too large for one task
    try:
        upsert.write_quotes_table(spark, listings, prices.where("msg_id % 2 = 0"), table)
        assert files() == {f"month=2015-0{m}-01": 1 for m in (1, 2, 3)}
        upsert.merge_batch(spark, table, listings, prices.where("msg_id % 2 = 1"), f"{table}-staging")
        assert files() == {f"month=2015-0{m}-01": 1 for m in (1, 2, 3)}
    finally:
        spark.conf.set(small, "true")
    assert upsert.read_quotes_table(spark, table).count() == prices.select("ticker", "date").distinct().count()


def test_snapshot_then_newer_batches_equal_full_read(spark):
    rows = _messages()
    root = tempfile.mkdtemp(prefix="stream-test-")
    landing, table, checkpoint = (os.path.join(root, n) for n in ("in", "table", "cp"))
    _land(spark, rows[:20], landing, 2)
    stream_jobs.start_current_bars(stream_jobs.feed_stream(spark, landing, 1), table,
                                   checkpoint).awaitTermination()
    key = feed.version_key()
    upto = stream_jobs.write_snapshot(spark, table, ["ticker", "date"],
                                      os.path.join(root, "snap"), key)
    _land(spark, rows[20:], landing, 2)
    stream_jobs.start_current_bars(stream_jobs.feed_stream(spark, landing, 1), table,
                                   checkpoint).awaitTermination()
    combined = stream_jobs.read_with_snapshot(spark, os.path.join(root, "snap"), upto, table,
                                              ["ticker", "date"], key)
    full = stream_jobs.read_current_bars(spark, table)
    cols = ["ticker", "date", "close", "msg_id"]
    assert sorted(combined.select(*cols).collect()) == sorted(full.select(*cols).collect())


def test_quotes_and_yearly_stats_streams_survive_a_restart(spark):
    from bourse.operators import quotes as quote_ops, stats
    rows = _messages()
    listings = spark.createDataFrame([("AAA", "NYSE", "A, INC", "TECH", "CHIPS")], schemas.LISTINGS)
    root = tempfile.mkdtemp(prefix="stream-test-")
    landing = os.path.join(root, "in")

    def run():
        stream_jobs.start_prepare_quotes(stream_jobs.feed_stream(spark, landing, 1), listings,
                                         os.path.join(root, "quotes"),
                                         os.path.join(root, "cp-quotes")).awaitTermination()
        stream_jobs.start_ticker_year_stats(stream_jobs.feed_stream(spark, landing, 1),
                                            os.path.join(root, "bars"),
                                            os.path.join(root, "stats"),
                                            os.path.join(root, "cp-stats")).awaitTermination()

    _land(spark, rows[:9], landing, 2)
    run()
    _land(spark, rows[9:], landing, 3)
    run()
    prices = spark.createDataFrame(rows, schemas.DAILY_PRICES)
    want_quotes = quote_ops.prepare_quotes(listings, prices)
    got_quotes = stream_jobs.read_quotes(spark, os.path.join(root, "quotes"))
    assert sorted(got_quotes.collect()) == sorted(want_quotes.collect())
    cols = stream_jobs.STREAM_STATS_COLUMNS
    want = stats.ticker_year_stats(want_quotes).select(*cols)
    got = stream_jobs.read_ticker_year_stats(spark, os.path.join(root, "stats"))
    assert sorted(got.collect()) == sorted(want.collect())
