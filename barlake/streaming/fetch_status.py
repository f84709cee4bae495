"""Keep each symbol's download status current as attempt records stream in.

A streaming aggregation keeps, per symbol, the latest attempt (by request
time, then attempt id), the counts of attempts, errors and empty results,
and the last success time.  Its state lives in the stream's checkpoint, so
a restarted query continues from where it stopped.  Each micro-batch emits
only the symbols it changed (update mode), and those rows replace the
symbols' rows in a status table kept in hash buckets of the symbol.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from barlake import schemas
from barlake.operators.ingest import STATUS_COLUMNS
from barlake.session import checkpointed
from barlake.sinks.buckets import read_buckets, replace_keys


def status_updates(runs: DataFrame) -> DataFrame:
    """Running per-symbol status over a stream of attempt records."""
    latest = F.max(F.struct("requested_at", "fetch_id", "status", "message"))
    return runs.groupBy("symbol").agg(
        latest.alias("latest"),
        F.count(F.lit(1)).alias("attempts"),
        F.sum(F.when(F.col("status") == "error", 1).otherwise(0)).cast("bigint").alias("errors"),
        F.sum(F.when(F.col("status") == "empty", 1).otherwise(0)).cast("bigint").alias("empties"),
        F.max(F.when(F.col("status") == "ok", F.col("requested_at"))).alias("last_ok_at"),
    ).select(
        "symbol",
        F.col("latest.status").alias("latest_status"),
        F.col("latest.requested_at").alias("latest_at"),
        "attempts",
        "errors",
        "empties",
        "last_ok_at",
    )


def start_fetch_status(
    spark: SparkSession,
    source: str,
    table_path: str,
    checkpoint: str,
    buckets: int = 16,
    available_now: bool = False,
    processing_time: str | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Stream attempt records (Parquet files under ``source``) into the status table."""
    reader = spark.readStream.schema(schemas.FETCH_RUNS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    updates = status_updates(reader.parquet(source))

    def upsert(batch: DataFrame, epoch_id: int) -> None:
        # Read for the buckets it touches and again for its rows, aggregated once.
        rows = checkpointed(batch)
        replace_keys(batch.sparkSession, table_path, rows, rows.select("symbol"), ["symbol"], "symbol", buckets)

    writer = (
        updates.writeStream.outputMode("update")
        .foreachBatch(upsert)
        .option("checkpointLocation", checkpoint)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def read_status(spark: SparkSession, table_path: str) -> DataFrame:
    """The stored status of every symbol requested so far."""
    found = read_buckets(spark, table_path)
    if found is None:
        empty = spark.createDataFrame([], schemas.FETCH_RUNS)
        return status_updates(empty).select(STATUS_COLUMNS)
    return found.select(STATUS_COLUMNS)
