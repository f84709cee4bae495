"""Catalog tables with declared schemas, model materialisation and views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barlake.schemas import BAR_COLUMNS, SYMBOL_MAX_LENGTH

# Declared column types of the two fact tables (stock_data and etf_data).
FACT_TABLE_COLUMNS = (
    "transaction_date DATE NOT NULL, open DOUBLE, high DOUBLE, low DOUBLE, "
    "close DOUBLE, adj_close DOUBLE, volume BIGINT, "
    f"symbol VARCHAR({SYMBOL_MAX_LENGTH}) NOT NULL"
)

# Declared column types of the directory table (symbols).
DIRECTORY_TABLE_COLUMNS = (
    "line_no BIGINT, nasdaq_traded VARCHAR(255), symbol VARCHAR(255), "
    "security_name VARCHAR(255), listing_exchange VARCHAR(255), "
    "market_category VARCHAR(255), etf VARCHAR(255), round_lot_size DOUBLE, "
    "test_issue VARCHAR(255), financial_status VARCHAR(255), cqs_symbol VARCHAR(255), "
    "nasdaq_symbol VARCHAR(255), nextshares VARCHAR(255)"
)


def _location(path: str | None) -> str:
    return f" LOCATION '{path}'" if path else ""


def create_fact_table(spark: SparkSession, name: str, path: str | None = None) -> None:
    """Create a fact table if absent: declared types, Parquet, partitioned by symbol."""
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({FACT_TABLE_COLUMNS}) "
        f"USING parquet OPTIONS (compression 'zstd') PARTITIONED BY (symbol){_location(path)}"
    )


def write_fact_table(df: DataFrame, name: str, path: str | None = None) -> None:
    """Replace a fact table's contents with ``df``, keeping the declared schema.

    The table is created first if absent.  The insert replaces every earlier
    partition (a full refresh).  Each symbol's rows go to one task, so every
    partition gets a single file; a fact table holds one row per symbol,
    trading day and directory line, which bounds one symbol's share.
    """
    spark = df.sparkSession
    create_fact_table(spark, name, path)
    ordered = df.select(BAR_COLUMNS).repartition("symbol").sortWithinPartitions(
        "symbol", "transaction_date"
    )
    # A full refresh must drop partitions the new contents lack, which only a
    # static overwrite does; the session may default to dynamic overwrites.
    key = "spark.sql.sources.partitionOverwriteMode"
    previous = spark.conf.get(key)
    spark.conf.set(key, "static")
    try:
        ordered.write.insertInto(name, overwrite=True)
    finally:
        spark.conf.set(key, previous)


def write_directory_table(df: DataFrame, name: str, path: str | None = None) -> None:
    """Replace the directory table (symbols) with ``df`` under its declared types."""
    spark = df.sparkSession
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({DIRECTORY_TABLE_COLUMNS}) USING parquet"
        f"{_location(path)}"
    )
    df.write.insertInto(name, overwrite=True)


def materialize(df: DataFrame, name: str, path: str | None = None, bucket_by: str | list[str] | None = None,
                buckets: int = 0, sort_by: list[str] | None = None) -> None:
    """Rebuild a model in full as a catalog table.

    With ``bucket_by`` the table is bucketed (and sorted within buckets), so
    later windows and aggregates keyed on these columns read it without a
    shuffle.  Each bucket is written by one task, as a single file.
    """
    if bucket_by:
        keys = [bucket_by] if isinstance(bucket_by, str) else bucket_by
        n = buckets or df.sparkSession.sparkContext.defaultParallelism
        # The shuffle and the buckets use the same hash, so a partition is a bucket.
        writer = df.repartition(n, *keys).write.bucketBy(n, *keys)
        if sort_by:
            writer = writer.sortBy(*sort_by)
    else:
        writer = df.write
    writer = writer.mode("overwrite").format("parquet").option("compression", "zstd")
    if path:
        writer = writer.option("path", path)
    writer.saveAsTable(name)


def create_view(spark: SparkSession, name: str, sql: str) -> None:
    """Store a model as a view that follows its inputs."""
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS {sql}")


def run_sql(spark: SparkSession, sql: str, **tables: DataFrame) -> DataFrame:
    """Name DataFrames as temporary views and query them with SQL."""
    for view, df in tables.items():
        df.createOrReplaceTempView(view)
    return spark.sql(sql)
