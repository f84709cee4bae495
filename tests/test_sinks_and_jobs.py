"""Sources and sinks round-trip; the jobs skip, fetch and load as described."""

import datetime as dt
import os
import uuid

import pandas as pd
import pytest
from pyspark.sql import functions as F

from barlake import schemas
from barlake.plans import jobs, lake_queries as lq
from barlake.sinks import files as file_sinks
from barlake.sinks import tables as table_sinks
from barlake.sources.files import read_staged_directory
from barlake.sources.tables import read_listings, read_price_bars
from tests.frames import spark_rows

# Made-up symbols whose spelling is easy to lose on the way: a leading zero,
# the ticker NA, a class suffix and a preferred-share marker.
TRICKY = ["001", "NA", "ABCD.B", "ABCD$A"]


@pytest.fixture()
def tricky_bars(spark):
    rows = []
    for i, s in enumerate(TRICKY):
        for d in range(3):
            rows.append((dt.date(2024, 1, 2 + d), 1.0 + i, 2.0, 0.5, 1.5, 1.4, 100 * (d + 1), s))
    return spark.createDataFrame(rows, schemas.BARS)


def test_bars_per_symbol_round_trip(spark, tricky_bars, scratch_dir):
    out = os.path.join(scratch_dir, "lake")
    file_sinks.write_bars_per_symbol(tricky_bars, out)
    back = file_sinks.read_bars_per_symbol(spark, out)
    assert spark_rows(back) == spark_rows(tricky_bars)
    assert len([d for d in os.listdir(out) if d.startswith("symbol=")]) == len(TRICKY)
    # Rewriting one symbol replaces only its folder.
    file_sinks.write_bars_per_symbol(tricky_bars.where(F.col("symbol") == "NA").limit(1), out)
    again = file_sinks.read_bars_per_symbol(spark, out)
    assert again.where(F.col("symbol") == "NA").count() == 1
    assert again.where(F.col("symbol") != "NA").count() == 9


def test_fact_table_keeps_types_and_prunes_partitions(spark, tricky_bars, scratch_dir):
    name = "facts_" + uuid.uuid4().hex[:8]
    table_sinks.write_fact_table(tricky_bars, name, os.path.join(scratch_dir, "t"))
    back = spark.table(name)
    assert spark_rows(back.select(schemas.BAR_COLUMNS)) == spark_rows(tricky_bars)
    types = dict(back.dtypes)
    assert types["transaction_date"] == "date" and types["volume"] == "bigint"
    one = back.where(F.col("symbol") == "001")
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "001" in plan
    # A second load replaces the contents.
    table_sinks.write_fact_table(tricky_bars.where(F.col("symbol") == "NA"), name)
    assert spark.table(name).count() == 3


def test_fact_table_rejects_long_symbols(spark, scratch_dir):
    rows = [(dt.date(2024, 1, 2), 1.0, 1.0, 1.0, 1.0, 1.0, 1, "X" * 11)]
    long_symbol = spark.createDataFrame(rows, schemas.BARS)
    assert jobs.fact_rows_within_contract(long_symbol).count() == 0


def test_extract_job_stages_the_cleaned_directory(spark, sf001, scratch_dir):
    staged = os.path.join(scratch_dir, "list_symbols")
    cleaned, kept = jobs.extract_symbol_directory(read_listings(spark, sf001), staged)
    assert kept == cleaned.where(F.col("symbol").isNotNull()).count()
    back = read_staged_directory(spark, staged, infer=False)
    assert back.count() == cleaned.count()
    assert back.where(F.col("symbol") == "NA").count() == cleaned.where(F.col("symbol") == "NA").count()


# A made-up history provider: one symbol has rows, one has none and one
# fails, so every download outcome occurs.
def stub_provider(symbol, period):
    if symbol == "AAA":
        return pd.DataFrame({"Date": ["2024-01-02", "2024-01-03"], "Open": [1.0, 2.0], "High": [2.0, 3.0],
                             "Low": [0.5, 1.5], "Close": [1.5, 2.5], "Adj Close": [1.5, 2.5], "Volume": [10.0, 20.0]})
    if symbol == "ERR":
        raise ConnectionError("made-up timeout for the test")
    return None


def test_download_outcomes(spark, scratch_dir):
    # A made-up directory of four symbols, one of them already stored.
    directory = spark.createDataFrame(
        [(i + 1, "Y", s, s, "Q", None, "N", 100.0, "N", None, s, s, "N") for i, s in enumerate(["AAA", "NONE", "ERR", "OLD"])],
        schemas.LISTINGS,
    )
    stored = spark.createDataFrame(
        [("symbol_hist/OLD", "2020-01-02", 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, "OLD", 1, dt.datetime(2020, 1, 3))],
        schemas.PRICE_BARS,
    )
    lake = os.path.join(scratch_dir, "lake")
    result = jobs.download_history(spark, directory, stored, stub_provider, lake, run_at=dt.datetime(2024, 1, 4))
    runs = {r.symbol: r for r in spark.read.parquet(result.runs_path).collect()}
    assert set(runs) == {"AAA", "NONE", "ERR"}
    assert runs["AAA"].status == "ok" and runs["NONE"].status == "empty"
    assert runs["ERR"].status == "error" and "made-up timeout" in runs["ERR"].message
    lines = spark.read.parquet(result.staged_path)
    assert lines.count() == 2 and {r.symbol for r in lines.collect()} == {"AAA"}
    assert len({r.fetch_id for r in spark.read.parquet(result.runs_path).collect()}) == 3
    # The staged lines load as bars.
    from barlake.operators.bars import load_bars

    assert load_bars(lines).count() == 2


def test_warehouse_load_splits_stock_and_etf(spark, sf001, scratch_dir):
    tables = jobs.warehouse_tables(suffix="_" + uuid.uuid4().hex[:8])
    out = jobs.load_warehouse_tables(
        spark, lq.cleaned_directory(spark, sf001), read_price_bars(spark, sf001), tables,
        os.path.join(scratch_dir, "wh"),
    )
    stock = out.where(F.col("target_table") == "stock_data").drop("target_table")
    etf = out.where(F.col("target_table") == "etf_data").drop("target_table")
    assert spark_rows(stock) == spark_rows(lq.stock_data(spark, sf001))
    assert spark_rows(etf) == spark_rows(lq.etf_data(spark, sf001))
    assert stock.select("symbol").intersect(etf.select("symbol")).count() == 0
    assert spark.table(tables.symbols).count() > 0


def test_models_as_tables_views_and_sql(spark, tricky_bars, scratch_dir):
    suffix = uuid.uuid4().hex[:8]
    table_sinks.materialize(tricky_bars, f"m_{suffix}", os.path.join(scratch_dir, "m"))
    assert spark.table(f"m_{suffix}").count() == 12
    table_sinks.create_view(spark, f"v_{suffix}", f"SELECT * FROM m_{suffix} WHERE symbol = 'NA'")
    assert spark.table(f"v_{suffix}").count() == 3
    got = table_sinks.run_sql(spark, "SELECT count(*) AS n FROM bars WHERE volume > 100", bars=tricky_bars)
    assert got.first().n == 8


def test_bar_lake_csv_loads_as_bars(spark, scratch_dir):
    from barlake.operators.bars import load_bars
    from barlake.sources.files import read_bar_lake, staged_lines_from_lake

    root = os.path.join(scratch_dir, "lake")
    os.makedirs(os.path.join(root, "symbol_hist"))
    os.makedirs(os.path.join(root, "hist"))
    # Made-up objects in both layouts; volumes written as 20.0 by a frame with gaps.
    with open(os.path.join(root, "symbol_hist", "ABCD$A"), "w") as f:
        f.write("Date,Open,High,Low,Close,Adj Close,Volume,symbol\n2024-01-02,1.0,2.0,0.5,1.5,1.5,20.0,ABCD$A\n")
    with open(os.path.join(root, "hist", "BBB.B.csv"), "w") as f:
        f.write("Date,Open,High,Low,Close,Adj Close,Volume\n2024-01-03 00:00:00-05:00,3.0,4.0,2.0,3.5,3.5,7\n")
    lake = read_bar_lake(spark, root, with_write_time=True)
    rows = {r.source_file: r for r in lake.collect()}
    assert set(rows) == {"symbol_hist/ABCD$A", "hist/BBB.B.csv"}
    assert rows["symbol_hist/ABCD$A"].volume == "20.0" and rows["hist/BBB.B.csv"].symbol is None
    bars = {r.symbol: r for r in load_bars(staged_lines_from_lake(lake)).collect()}
    assert bars["ABCD$A"].volume == 20 and bars["BBB"].transaction_date == dt.date(2024, 1, 3)


def test_bar_lake_rejects_a_header_of_the_wrong_layout(spark, scratch_dir):
    from barlake.sources.files import read_bar_lake

    root = os.path.join(scratch_dir, "lake")
    os.makedirs(os.path.join(root, "symbol_hist"))
    with open(os.path.join(root, "symbol_hist", "AAA"), "w") as f:
        f.write("Open,Date,High,Low,Close,Adj Close,Volume,symbol\n1.0,2024-01-02,2.0,0.5,1.5,1.5,20,AAA\n")
    with pytest.raises(Exception):
        read_bar_lake(spark, root).collect()


def test_second_refresh_fetches_nothing_and_rebuilds_the_same_tables(spark, scratch_dir):
    # Made-up directory: one stock served by the stub provider, one symbol it
    # has nothing for, one whose download fails.
    listings = spark.createDataFrame(
        [(i + 1, "Y", s, s, "Q", None, "N", 100.0, "N", None, s, s, "N") for i, s in enumerate(["AAA", "NONE", "ERR"])],
        schemas.LISTINGS,
    )
    root = os.path.join(scratch_dir, "refresh")
    suffix = "_" + uuid.uuid4().hex[:8]
    first = {r.model: r.rows for r in jobs.run_refresh(spark, listings, stub_provider, root, suffix=suffix).collect()}
    first_rows = spark_rows(spark.table(f"stock_data{suffix}"))
    second = {r.model: r.rows for r in jobs.run_refresh(spark, listings, stub_provider, root, suffix=suffix).collect()}
    assert first["stock_data"] == second["stock_data"] == 2
    assert first["daily_stock_performance"] == second["daily_stock_performance"] == 2
    assert spark_rows(spark.table(f"stock_data{suffix}")) == first_rows
    # The second run requests only what is still missing: the empty and failed symbols.
    runs = spark.read.parquet(os.path.join(root, "lake", "fetch_runs"))
    assert runs.where(F.col("symbol") == "AAA").count() == 1
    assert runs.where(F.col("symbol") == "ERR").count() == 2


def test_each_bucket_is_one_file(spark, sf001, scratch_dir):
    name = "bucketed_" + uuid.uuid4().hex[:8]
    table_sinks.materialize(lq.stock_data(spark, sf001).repartition(7), name, f"{scratch_dir}/t", bucket_by="symbol", buckets=5)
    assert len(spark.table(name).inputFiles()) <= 5
