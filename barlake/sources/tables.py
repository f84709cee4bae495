"""Readers for the lake's Parquet tables and named warehouse tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barlake import schemas


def _conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the declared columns in declared order, with declared types."""
    return df.select(
        [F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields]
    )


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_listings(spark: SparkSession, root: str) -> DataFrame:
    """The symbol directory, one row per line of the exchange's file."""
    return _conform(spark.read.parquet(table_path(root, "listings")), schemas.LISTINGS)


def read_price_bars(spark: SparkSession, root: str) -> DataFrame:
    """Staged daily bars, as delivered by each download."""
    return _conform(
        spark.read.parquet(table_path(root, "price_bars")), schemas.PRICE_BARS
    )


def read_fetch_runs(spark: SparkSession, root: str) -> DataFrame:
    """The log of history download attempts."""
    return _conform(
        spark.read.parquet(table_path(root, "fetch_runs")), schemas.FETCH_RUNS
    )


def read_table(
    spark: SparkSession,
    name: str,
    jdbc_url: str | None = None,
    properties: dict | None = None,
) -> DataFrame:
    """A named warehouse table: from the catalog, or over JDBC when a URL is given."""
    if jdbc_url:
        return spark.read.jdbc(jdbc_url, name, properties=properties or {})
    return spark.table(name)
