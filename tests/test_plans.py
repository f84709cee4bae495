"""Plan shape: broadcast joins, one shuffle per window, pushdown, no Python."""

import datetime as dt
import os
import uuid


from barlake.operators import analytics, bars as bar_ops
from barlake.plans import jobs, lake_queries as lq
from tests.frames import spark_rows


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_fact_split_broadcasts_the_directory(spark, sf001):
    assert "BroadcastHashJoin" in plan_of(lq.stock_data(spark, sf001))


def test_windows_share_one_exchange_over_stored_bars(spark, sf001, scratch_dir):
    path = os.path.join(scratch_dir, "stock")
    lq.stock_data(spark, sf001).write.parquet(path)
    stock = spark.read.parquet(path)
    perf = analytics.daily_performance(stock)
    averages = analytics.moving_averages(stock)
    joined = perf.join(averages, ["symbol", "transaction_date"])
    assert plan_of(perf).count("Exchange hashpartitioning(symbol") == 1
    assert plan_of(averages).count("Exchange hashpartitioning(symbol") == 1
    assert "Window" in plan_of(joined)


def test_symbol_filter_reaches_the_scan(spark, sf001, scratch_dir):
    path = os.path.join(scratch_dir, "stock")
    lq.stock_data(spark, sf001).write.parquet(path)
    series = analytics.moving_average_series(spark.read.parquet(path), "AMZN")
    assert "PushedFilters: [IsNotNull(symbol), EqualTo(symbol,AMZN)]" in plan_of(series)


def test_scans_read_only_needed_columns(spark, sf001):
    plan = plan_of(lq.fetch_success_by_month(spark, sf001))
    assert "ReadSchema: struct<symbol:string,requested_at:timestamp,status:string>" in plan


def test_no_python_in_query_plans(spark, sf001):
    for name in ["load_bars", "stock_data", "daily_stock_performance", "moving_averages",
                 "monthly_summary", "late_bar_arrivals", "symbol_coverage", "check_bar_contract"]:
        plan = plan_of(getattr(lq, name)(spark, sf001))
        assert "EvalPython" not in plan and "PythonUDF" not in plan, name


def test_models_read_bucketed_stock_without_shuffle(spark, sf001, scratch_dir):
    suffix = "_" + uuid.uuid4().hex[:8]
    jobs.build_analytics_models(spark, lq.stock(spark, sf001), location=os.path.join(scratch_dir, "m"), suffix=suffix)
    by_symbol = spark.table(f"stock_by_symbol{suffix}")
    for model in [analytics.daily_performance(by_symbol), analytics.moving_averages(by_symbol),
                  analytics.monthly_summary(by_symbol)]:
        assert "Exchange" not in plan_of(model)


def test_mirror_joins_requests_without_moving_its_bars(spark):
    line = ("symbol_hist/QVX", "2024-01-02", 1.0, 2.0, 1.0, 2.0, 2.0, 5.0, "QVX", 1, dt.datetime(2024, 1, 3))
    names = ["source_file", "trade_date", "open", "high", "low", "close", "adj_close", "volume", "symbol", "fetch_id", "fetched_at"]
    history = spark.createDataFrame([line], names)
    requests = spark.createDataFrame([("QVX", "max"), ("none such", "1y")], "symbol string, period string")
    key = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(key)
    spark.conf.set(key, "-1")  # the bars are too large to broadcast
    try:
        fetched = jobs.table_provider(history).fetch(requests)
        assert plan_of(fetched).count("BroadcastHashJoin") == 2
        assert {tuple(r) for r in fetched.select("symbol", "status").distinct().collect()} == {
            ("QVX", "ok"), ("none such", "empty")}
    finally:
        spark.conf.set(key, before)


def test_top_k_per_month_limits_before_the_shuffle(spark, sf001):
    plan = plan_of(lq.largest_daily_moves(spark, sf001))
    assert "WindowGroupLimit" in plan


def test_joins_start_no_job_and_broadcast_by_measured_size(spark):
    from barlake.operators import ingest

    # Made-up symbols: the planner expects millions of stored ones, and finds five.
    stored = spark.range(3_000_000).selectExpr("concat('S', id % 5) AS symbol").distinct()
    universe = spark.range(9).selectExpr("id AS line_no", "concat('S', id) AS symbol")
    spark.sparkContext.setJobGroup("build-only", "joins that are only built")
    try:
        pending = ingest.pending_symbols(universe, stored)
        assert not spark.sparkContext.statusTracker().getJobIdsForGroup("build-only")
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert "SortMergeJoin" in plan_of(pending)
    assert {r.symbol for r in pending.collect()} == {"S5", "S6", "S7", "S8"}
    assert "BroadcastHashJoin" in pending._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]


def test_symbol_and_period_filters_reach_the_staged_scan(spark, sf001):
    for query, pushed in [
        (lq.symbol_history(spark, sf001, "QVX"), "EqualTo(symbol,QVX)"),
        (lq.symbol_moving_average(spark, sf001, "QVX"), "EqualTo(symbol,QVX)"),
        (lq.basket_daily_change(spark, sf001, ["QVX", "FYYB"]), "In(symbol, [FYYB,QVX])"),
        (lq.filter_period(spark, sf001, "1mo", "2024-03-31"), "GreaterThan(trade_date,2024-02-29)"),
    ]:
        filters = [line for line in plan_of(query).split("\n") if "FileScan" in line and "/price_bars" in line]
        assert filters and all(pushed in line for line in filters), pushed


def test_filters_on_raw_columns_lose_nothing(spark, odd):
    whole = lq.stock_data(spark, odd)
    assert spark_rows(lq.symbol_history(spark, odd, "QVX")) == spark_rows(analytics.symbol_history(whole, "QVX"))
    assert lq.symbol_history(spark, odd, "QVX").count() > 0
    for period in ("1mo", "ytd", "10y", "max"):
        want = bar_ops.filter_period(lq.load_bars(spark, odd), period, "2022-03-31")
        assert spark_rows(lq.filter_period(spark, odd, period, "2022-03-31")) == spark_rows(want)
