"""Streams and incremental refreshes end where the batch queries end."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from barlake import schemas
from barlake.operators import analytics, bars as bar_ops, facts, ingest, incremental
from barlake.sinks import buckets
from barlake.streaming import bar_ingest, fetch_status, monthly_summary
from tests.frames import spark_rows


def staged_rows():
    """Made-up staged lines: two symbols over two months, re-delivered with
    revised closes, one late delivery of an old day, and bad lines."""
    rows = []
    fetch = 0
    for delivery, fetched in enumerate([dt.datetime(2024, 3, 1), dt.datetime(2024, 3, 5), dt.datetime(2024, 2, 1)]):
        for symbol in ["AAA", "BBB"]:
            fetch += 1
            for day in range(1, 25):
                d = dt.date(2024, 1, 1) + dt.timedelta(days=day * 2)
                close = 10.0 + day + delivery * 0.5
                rows.append((f"symbol_hist/{symbol}", d.isoformat(), close - 1, close + 1, close - 2, close, close, 100.0 * day,
                             symbol, fetch, fetched))
    rows.append(("symbol_hist/AAA", "Date", None, None, None, None, None, None, "AAA", 99, dt.datetime(2024, 3, 5)))
    rows.append(("symbol_hist/", "2024-01-09", 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, " ", 98, dt.datetime(2024, 3, 5)))
    return rows


@pytest.fixture()
def staged(spark):
    return spark.createDataFrame(staged_rows(), schemas.PRICE_BARS)


@pytest.fixture()
def directory(spark):
    # Made-up directory: AAA is a stock, BBB an ETF.
    return spark.createDataFrame(
        [(1, "Y", "AAA", "A", "Q", None, "N", 100.0, "N", None, "AAA", "AAA", "N"),
         (2, "Y", "BBB", "B", "Q", None, "Y", 100.0, "N", None, "BBB", "BBB", "N")],
        schemas.LISTINGS,
    )


def rounds_of(df, folder, rounds=2):
    part = F.pmod(F.xxhash64("fetch_id", "trade_date"), F.lit(rounds))
    return [lambda i=i: df.where(part == i).repartition(2).write.mode("append").parquet(folder) for i in range(rounds)]


def run_available(start):
    q = start()
    q.awaitTermination()
    assert q.exception() is None


def test_bar_ingest_stream_survives_restart(spark, staged, scratch_dir):
    source, checkpoint = os.path.join(scratch_dir, "src"), os.path.join(scratch_dir, "ckpt")
    lake = incremental.IncrementalLake(os.path.join(scratch_dir, "lake"), buckets=4)
    for stage in rounds_of(staged, source):
        stage()
        run_available(lambda: bar_ingest.start_bar_ingest(
            spark, source, lake, checkpoint, available_now=True, max_files_per_trigger=1))
    assert spark_rows(incremental.read_store(spark, lake)) == spark_rows(bar_ops.load_bars(staged))
    assert spark_rows(bar_ingest.read_quarantine(spark, lake)) == spark_rows(bar_ops.rejected_lines(staged))
    # A restart with nothing new changes nothing.
    run_available(lambda: bar_ingest.start_bar_ingest(spark, source, lake, checkpoint, available_now=True))
    assert spark_rows(incremental.read_store(spark, lake)) == spark_rows(bar_ops.load_bars(staged))


def test_monthly_summary_stream_takes_late_revisions(spark, staged, directory, scratch_dir):
    source, checkpoint = os.path.join(scratch_dir, "src"), os.path.join(scratch_dir, "ckpt")
    lake = incremental.IncrementalLake(os.path.join(scratch_dir, "lake"), buckets=4)
    for stage in rounds_of(staged, source):
        stage()
        run_available(lambda: monthly_summary.start_monthly_summary(
            spark, source, lake, directory, checkpoint, available_now=True, max_files_per_trigger=1))
    expected = analytics.monthly_summary(facts.stock_bars(bar_ops.load_bars(staged), directory))
    assert spark_rows(incremental.read_monthly_summary(spark, lake)) == spark_rows(expected)


def test_fetch_status_stream(spark, scratch_dir):
    # Made-up attempt records: errors followed by success, and a tie on time.
    t = dt.datetime(2024, 1, 1)
    runs = spark.createDataFrame(
        [(1, "AAA", "max", t, "error", "made-up failure"), (2, "AAA", "5d", t + dt.timedelta(days=1), "ok", None),
         (3, "BBB", "max", t, "empty", None), (4, "BBB", "max", t, "error", "made-up failure"),
         (5, "CCC", "1mo", t, "ok", None)],
        schemas.FETCH_RUNS,
    )
    source, checkpoint, table = (os.path.join(scratch_dir, p) for p in ("src", "ckpt", "status"))
    part = F.pmod(F.col("fetch_id"), F.lit(2))
    for i in range(2):
        runs.where(part == i).write.mode("append").parquet(source)
        run_available(lambda: fetch_status.start_fetch_status(spark, source, table, checkpoint, buckets=4, available_now=True))
    expected = ingest.fetch_status_report(runs).select(ingest.STATUS_COLUMNS)
    assert spark_rows(fetch_status.read_status(spark, table)) == spark_rows(expected)


def test_incremental_refresh_equals_full_build(spark, staged, directory, scratch_dir):
    lake = incremental.IncrementalLake(os.path.join(scratch_dir, "lake"), buckets=4)
    cutoff = F.lit(dt.datetime(2024, 3, 2))
    earlier, later = staged.where(F.col("fetched_at") < cutoff), staged.where(F.col("fetched_at") >= cutoff)
    incremental.initialize(spark, lake, earlier, directory)
    assert incremental.apply_deliveries(spark, lake, later, directory) > 0
    assert incremental.apply_deliveries(spark, lake, later, directory) == 0
    stock = facts.stock_bars(bar_ops.load_bars(staged), directory)
    assert spark_rows(incremental.read_monthly_summary(spark, lake)) == spark_rows(analytics.monthly_summary(stock))
    assert spark_rows(incremental.read_moving_averages(spark, lake)) == spark_rows(analytics.moving_averages(stock))
    assert spark_rows(incremental.read_store(spark, lake)) == spark_rows(bar_ops.load_bars(staged))


def test_delivery_staged_in_two_parts_is_loaded_whole(spark, staged, directory, scratch_dir):
    lake = incremental.IncrementalLake(os.path.join(scratch_dir, "lake"), buckets=4)
    part = staged.where("trade_date < '2024-01-20' or trade_date = 'Date'")
    for now in (part, staged):
        assert incremental.apply_deliveries(spark, lake, now, directory, models=()) > 0
        assert incremental.apply_deliveries(spark, lake, now, directory, models=()) == 0
        assert spark_rows(incremental.read_store(spark, lake)) == spark_rows(bar_ops.load_bars(now))
        assert spark_rows(incremental.read_quarantine(spark, lake)) == spark_rows(bar_ops.rejected_lines(now))


def test_stop_before_the_ledger_is_written_repeats_no_rejected_line(spark, staged, directory, scratch_dir, monkeypatch):
    lake = incremental.IncrementalLake(os.path.join(scratch_dir, "lake"), buckets=4)
    # A stray header line delivered twice counts twice.
    staged = staged.union(staged.where("trade_date = 'Date'"))

    def stop(*_):
        raise RuntimeError("made-up stop")

    with monkeypatch.context() as patched:
        patched.setattr(incremental, "merge_into_store", stop)
        with pytest.raises(RuntimeError, match="made-up stop"):
            incremental.apply_deliveries(spark, lake, staged.where("symbol = 'AAA'"), directory, models=())
    incremental.apply_deliveries(spark, lake, staged, directory, models=())
    assert spark_rows(incremental.read_quarantine(spark, lake)) == spark_rows(bar_ops.rejected_lines(staged))
    assert spark_rows(incremental.read_store(spark, lake)) == spark_rows(bar_ops.load_bars(staged))


def test_a_stop_before_the_commit_leaves_the_table_whole(spark, scratch_dir, monkeypatch):
    def put(values, n=4):
        rows = spark.createDataFrame(values, "k string, v int")
        buckets.replace_keys(spark, scratch_dir, rows.where("v >= 0"), rows.select("k"), ["k"], "k", n)

    def stored():
        return {r.k: r.v for r in buckets.read_buckets(spark, scratch_dir).collect()}

    put([("a", 1), ("b", 2), ("c", 3)])
    with monkeypatch.context() as patched:
        patched.setattr(spark, "createDataFrame", lambda *a, make=spark.createDataFrame, **k: (
            make(*a, **k) if a[1] != buckets._COMMITS else pytest.fail("made-up stop")))
        with pytest.raises(pytest.fail.Exception):
            put([("a", 9), ("d", 9)])
    assert stored() == {"a": 1, "b": 2, "c": 3}
    # The table keeps its own bucket count, and a key whose rows all go is gone.
    put([("a", 5), ("b", -1), ("e", 6)], n=7)
    assert stored() == {"a": 5, "c": 3, "e": 6}
    assert buckets.bucket_count(spark, scratch_dir, 7) == 4
    put([("a", -1), ("c", -1), ("e", -1)])
    assert buckets.read_buckets(spark, scratch_dir) is None


def test_models_catch_up_after_a_stop_behind_the_merge(spark, odd, scratch_dir, monkeypatch):
    staged = spark.read.parquet(f"{odd}/price_bars.parquet")
    directory = spark.read.parquet(f"{odd}/listings.parquet").where("test_issue = 'N'")
    lake = incremental.IncrementalLake(scratch_dir, buckets=4)
    earlier = staged.where("fetched_at < '2025-06-01'")
    incremental.initialize(spark, lake, earlier, directory)

    def stop(*args):
        raise InterruptedError("made-up stop")

    with monkeypatch.context() as patched:
        patched.setattr(incremental, "refresh_monthly_summary", stop)
        with pytest.raises(InterruptedError):
            incremental.apply_deliveries(spark, lake, staged, directory)
    incremental.apply_deliveries(spark, lake, staged, directory)
    stock = facts.stock_bars(bar_ops.load_bars(staged), directory)
    assert spark_rows(incremental.read_monthly_summary(spark, lake)) == spark_rows(analytics.monthly_summary(stock))
    assert spark_rows(incremental.read_moving_averages(spark, lake)) == spark_rows(analytics.moving_averages(stock))
