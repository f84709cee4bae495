"""Queries that run a whole job or a sink over a lake root and read its output back.

Each takes a session and the lake root and writes below a fresh folder of
the session's shared checkpoint folder (:func:`barlake.session.work_dir`),
then returns what it wrote, read back from storage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake import schemas
from barlake.plans import jobs, lake_queries as lq
from barlake.session import work_dir
from barlake.sinks import files as file_sinks
from barlake.sinks import jdbc as jdbc_sinks
from barlake.sinks import tables as table_sinks
from barlake.sources.tables import read_listings, read_price_bars


def _unique_suffix() -> str:
    return "_" + uuid.uuid4().hex[:10]


def read_staged_directory_inferred(spark: SparkSession, root: str) -> DataFrame:
    """Stage the cleaned directory as CSV, then read it with inferred types."""
    staged = work_dir(spark, "staged-directory")
    jobs.extract_symbol_directory(read_listings(spark, root), staged)
    return jobs.read_staged_directory_inferred(spark, staged)


def export_bars_per_symbol(spark: SparkSession, root: str) -> DataFrame:
    """Write merged bars to one CSV folder per symbol and read them back."""
    out = work_dir(spark, "bars-per-symbol")
    file_sinks.write_bars_per_symbol(lq.merged_bars(spark, root), out)
    return file_sinks.read_bars_per_symbol(spark, out)


def write_partitioned_stock_table(spark: SparkSession, root: str) -> DataFrame:
    """Store the stock bars as a symbol-partitioned table and read it back."""
    name = f"stock_data{_unique_suffix()}"
    table_sinks.write_fact_table(lq.stock(spark, root), name, work_dir(spark, "stock-table"))
    return spark.table(name).select(schemas.BAR_COLUMNS)


# Embedded database driver available with Spark's own jars.
EMBEDDED_DRIVER = "org.apache.derby.iapi.jdbc.AutoloadedDriver"


def database_export_stock_table(spark: SparkSession, root: str) -> DataFrame:
    """Replace database tables with the stock and ETF bars and read the stock table back.

    The database is an in-memory one inside this application's JVM, reached
    only by its own process.
    """
    url = f"jdbc:derby:memory:barlake{_unique_suffix()};create=true"
    props = {"driver": EMBEDDED_DRIVER}
    bars = lq.merged_bars(spark, root)
    directory = lq.cleaned_directory(spark, root)
    from barlake.operators import facts

    jdbc_sinks.write_jdbc(facts.stock_bars(bars, directory), url, "stock_data", props, partitions=4)
    jdbc_sinks.write_jdbc(facts.etf_bars(bars, directory), url, "etf_data", props, partitions=4)
    back = jdbc_sinks.read_jdbc(spark, url, "STOCK_DATA", props)
    return back.toDF(*[c.lower() for c in back.columns]).select(
        [F.col(f.name).cast(f.dataType).alias(f.name) for f in schemas.BARS.fields]
    )


def load_warehouse_tables(spark: SparkSession, root: str) -> DataFrame:
    """Run the warehouse load over the lake and return the written fact rows."""
    tables = jobs.warehouse_tables(suffix=_unique_suffix())
    return jobs.load_warehouse_tables(
        spark,
        lq.cleaned_directory(spark, root),
        read_price_bars(spark, root),
        tables,
        work_dir(spark, "warehouse"),
    )


def build_analytics_models(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild the model tables from the stock bars; one row per model with its size."""
    return jobs.build_analytics_models(
        spark, lq.stock(spark, root), location=work_dir(spark, "models"), suffix=_unique_suffix()
    )


def download_history(spark: SparkSession, root: str) -> DataFrame:
    """Download the directory's symbols into a new lake, from this lake as the mirror.

    The first run takes the default batch (3,000 symbols from the start of
    the directory); the second run asks for the whole list and skips every
    symbol the first one stored, so each symbol is fetched once.  A new
    lake's first run is a full reload.  Returns the attempt records of both
    runs.
    """
    lake = work_dir(spark, "download")
    directory = lq.cleaned_directory(spark, root)
    mirror = jobs.table_provider(read_price_bars(spark, root))
    first = jobs.download_history(spark, directory, None, mirror, lake, offset=0, limit=3000)
    stored = spark.read.parquet(first.staged_path)
    jobs.download_history(spark, directory, stored, mirror, lake, offset=0, limit=None)
    return spark.read.parquet(first.runs_path)


def refresh_end_to_end(spark: SparkSession, root: str) -> DataFrame:
    """Directory extract, download, warehouse load and model build, in order.

    The download fills a new lake from this lake as the mirror; the load and
    the models read only what the earlier steps stored.  Returns one row per
    stored output with its size.
    """
    return jobs.run_refresh(
        spark,
        read_listings(spark, root),
        jobs.table_provider(read_price_bars(spark, root)),
        work_dir(spark, "refresh"),
        suffix=_unique_suffix(),
    )


def extract_symbol_directory(spark: SparkSession, root: str) -> DataFrame:
    """Run the directory job: stage the cleaned directory as CSV and count its symbols.

    Returns the cleaned lines the job staged.
    """
    cleaned, _ = jobs.extract_symbol_directory(read_listings(spark, root), work_dir(spark, "list-symbols"))
    return cleaned


def symbol_history(spark: SparkSession, root: str, symbol: str = "AAPL") -> DataFrame:
    """Rebuild the single-symbol model as a table and read it back."""
    name = f"symbol_history{_unique_suffix()}"
    table_sinks.materialize(
        lq.symbol_history(spark, root, symbol), name, work_dir(spark, "symbol-history")
    )
    return spark.table(name)


def _loaded_lake(spark: SparkSession, root: str):
    """Merge every staged line into a new bars store, then rerun the same load.

    The rerun finds every delivery in the ledger and changes nothing.
    """
    from barlake.operators import incremental

    lake = incremental.IncrementalLake(work_dir(spark, "bars-store"), buckets=16)
    directory = lq.cleaned_directory(spark, root)
    staged = read_price_bars(spark, root)
    incremental.apply_deliveries(spark, lake, staged, directory, models=())
    incremental.apply_deliveries(spark, lake, staged, directory, models=())
    return lake


def load_bars(spark: SparkSession, root: str) -> DataFrame:
    """Merge the staged lines into a stored bars table and read the table back."""
    from barlake.operators import incremental

    return incremental.read_store(spark, _loaded_lake(spark, root))


def quarantine_bad_bars(spark: SparkSession, root: str) -> DataFrame:
    """Run the bar load and read back the lines it set aside, with their reasons."""
    from barlake.operators import incremental

    lake = _loaded_lake(spark, root)
    return incremental.read_quarantine(spark, lake)


def bar_version_history(spark: SparkSession, root: str) -> DataFrame:
    """Store every version of each bar as a table and read it back."""
    name = f"bar_versions{_unique_suffix()}"
    jobs.store_bar_versions(spark, read_price_bars(spark, root), name, work_dir(spark, "bar-versions"))
    return spark.table(name)
