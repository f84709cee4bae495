"""Queries that write and read back return what the batch queries compute."""

import pytest
from pyspark.sql import functions as F

from barlake.plans import job_queries as jq
from barlake.plans import lake_queries as lq
from tests.frames import spark_rows


@pytest.fixture(params=["sf001", "odd"])
def root(request):
    return request.getfixturevalue(request.param)


def test_export_per_symbol_reads_back_the_bars(spark, root):
    assert spark_rows(jq.export_bars_per_symbol(spark, root)) == spark_rows(lq.load_bars(spark, root))


def test_partitioned_stock_table_reads_back_stock_data(spark, root):
    assert spark_rows(jq.write_partitioned_stock_table(spark, root)) == spark_rows(lq.stock_data(spark, root))


def test_database_export_reads_back_stock_data(spark, root):
    assert spark_rows(jq.database_export_stock_table(spark, root)) == spark_rows(lq.stock_data(spark, root))


def test_warehouse_load_is_stock_plus_etf(spark, root):
    out = jq.load_warehouse_tables(spark, root)
    expected = lq.stock_data(spark, root).withColumn("target_table", F.lit("stock_data")).unionByName(
        lq.etf_data(spark, root).withColumn("target_table", F.lit("etf_data"))
    )
    assert spark_rows(out) == spark_rows(expected)


def test_download_stores_each_symbol_once_and_retries_the_rest(spark, root):
    runs = jq.download_history(spark, root)
    requested = lq.symbol_universe(spark, root).where(F.col("symbol").isNotNull()).select("symbol").distinct()
    assert spark_rows(runs.select("symbol").distinct()) == spark_rows(requested)
    # A stored symbol is never requested again; one that came back empty is.
    repeated = runs.groupBy("symbol").agg(F.count(F.lit(1)).alias("n"), F.max("status").alias("s"))
    assert repeated.where((F.col("n") > 1) & (F.col("s") == "ok")).count() == 0
    assert repeated.where((F.col("n") > 1) & (F.col("s") != "empty")).count() == 0
    stored = runs.where(F.col("status") == "ok").select("symbol")
    assert spark_rows(stored) == spark_rows(requested.join(lq.accepted(spark, root).select("symbol").distinct(), "symbol"))


def test_models_have_the_batch_sizes(spark, root):
    sizes = {r.model: r.rows for r in jq.build_analytics_models(spark, root).collect()}
    assert sizes["daily_stock_performance"] == lq.stock_data(spark, root).count()
    assert sizes["monthly_summary"] == lq.monthly_summary(spark, root).count()


def test_stored_load_and_quarantine_equal_the_batch_queries(spark, root):
    assert spark_rows(jq.load_bars(spark, root)) == spark_rows(lq.load_bars(spark, root))
    assert spark_rows(jq.quarantine_bad_bars(spark, root)) == spark_rows(lq.quarantine_bad_bars(spark, root))


def test_directory_job_and_symbol_model(spark, root):
    assert spark_rows(jq.extract_symbol_directory(spark, root)) == spark_rows(lq.extract_symbol_directory(spark, root))
    assert spark_rows(jq.symbol_history(spark, root, "QVX")) == spark_rows(lq.symbol_history(spark, root, "QVX"))
