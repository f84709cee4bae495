"""Parquet tables kept in hash buckets of a key, changed bucket by bucket.

Incremental refreshes and streaming batches change a small part of a large
table.  A writer reads the buckets that a batch touches, combines them with the
batch and writes their new contents to a new folder.  It then appends one small
file to the table's commits, which name the folder that holds each bucket.
Readers follow the commits, so a stop at any point leaves the table as it was
before or as it is after, never between.

A table has one writer at a time.  Folders that no commit names any more are
left in place for readers that still use them; remove them when none do.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BUCKET = "bucket"
_COMMITS = "version long, bucket int, folder string, buckets int"


def bucket_of(key: str | Column, buckets: int) -> Column:
    col = F.col(key) if isinstance(key, str) else key
    return F.pmod(F.xxhash64(col), F.lit(buckets)).cast("int")


def read_table(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet files at ``path``, or None when nothing has been written there yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return None
        raise


def _current(spark: SparkSession, path: str) -> dict[int, tuple]:
    """Each bucket's newest commit; at most one row per bucket reaches the driver."""
    commits = read_table(spark, f"{path}/commits")
    if commits is None:
        return {}
    newest = commits.groupBy(BUCKET).agg(F.max(F.struct("version", "folder", "buckets")).alias("last"))
    return {r[BUCKET]: r["last"] for r in newest.collect()}


def bucket_count(spark: SparkSession, path: str, otherwise: int) -> int:
    """The number of buckets that the table was made with, or ``otherwise`` for a new one."""
    return next((last["buckets"] for last in _current(spark, path).values()), otherwise)


def read_buckets(spark: SparkSession, path: str, only: list[int] | None = None) -> DataFrame | None:
    """The table's rows with their ``bucket``, or None if it holds none.

    With ``only`` no other bucket's files are opened.
    """
    folders = [f"{path}/data/run={last['folder']}/{BUCKET}={b}" for b, last in sorted(_current(spark, path).items())
               if last["folder"] and (only is None or b in only)]
    if not folders:
        return None
    return spark.read.option("basePath", f"{path}/data").parquet(*folders).drop("run")


def write_buckets(
    spark: SparkSession, path: str, rows: DataFrame, touched: list[int], buckets: int, dealt: bool = False
) -> None:
    """Replace the contents of the ``touched`` buckets with ``rows``, which carry their ``bucket``.

    A touched bucket without rows becomes empty.  Adaptive execution lets
    several tasks write a bucket that is large.  Rows that are ``dealt`` lie
    together by bucket already and are written where they are.
    """
    run = f"r{uuid.uuid4().hex}"
    placed = rows if dealt else rows.hint("rebalance", BUCKET)
    placed.write.partitionBy(BUCKET).parquet(f"{path}/data/run={run}")
    written = read_table(spark, f"{path}/data/run={run}")
    filled = set() if written is None else set(touched_buckets(written))
    version = 1 + max((last["version"] for last in _current(spark, path).values()), default=0)
    commit = [(version, b, run if b in filled else None, buckets) for b in touched]
    # One file, so the commit takes effect whole or not at all.
    spark.createDataFrame(commit, _COMMITS).coalesce(1).write.mode("append").parquet(f"{path}/commits")


def touched_buckets(updates: DataFrame) -> list[int]:
    """Bucket numbers present in ``updates``; at most the table's bucket count."""
    return sorted(r[0] for r in updates.select(BUCKET).distinct().collect())


def rewrite_buckets(
    spark: SparkSession,
    path: str,
    updates: DataFrame,
    combine: Callable[[DataFrame | None, DataFrame], DataFrame],
    key: str,
    buckets: int,
) -> None:
    """Rewrite the buckets of ``path`` that ``updates`` touch by their ``key``.

    ``combine(existing, updates)`` returns the new contents of those buckets,
    given their current rows (None if there are none).  A table that exists
    keeps its own number of buckets.
    """
    n = bucket_count(spark, path, buckets)
    hit = touched_buckets(updates.select(bucket_of(key, n).alias(BUCKET)))
    if hit:
        existing = read_buckets(spark, path, hit)
        fresh = combine(existing.drop(BUCKET) if existing is not None else None, updates)
        write_buckets(spark, path, fresh.withColumn(BUCKET, bucket_of(key, n)), hit, n)


def replace_keys(
    spark: SparkSession,
    path: str,
    rows: DataFrame,
    touched: DataFrame,
    key_cols: list[str],
    bucket_key: str,
    buckets: int,
    drop_condition: Callable[[DataFrame, DataFrame], Column] | None = None,
) -> None:
    """Replace every row of ``touched`` keys with ``rows``.

    ``touched`` lists the keys (``key_cols``) whose rows are recomputed;
    ``rows`` are their new rows (a touched key may get none).  Rows of
    untouched keys in the same buckets pass through unchanged.
    ``drop_condition(existing, touched)`` narrows what is replaced within a
    key (for example only days from a given date on).
    """
    def combine(existing: DataFrame | None, keys: DataFrame) -> DataFrame:
        if existing is None:
            return rows
        if drop_condition is None:
            kept = existing.join(keys.select(key_cols), key_cols, "left_anti")
        else:
            kept = existing.join(keys, drop_condition(existing, keys), "left_anti")
        return kept.unionByName(rows.select(kept.columns))

    rewrite_buckets(spark, path, touched, combine, bucket_key, buckets)
