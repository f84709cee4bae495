"""Stream newly staged bar files into the bars store.

Staged Parquet files are read as a file stream.  Each micro-batch is split
into accepted and rejected lines; accepted lines are upserted into the
bucketed bars store with the newest-delivery rule, and rejected lines are
written to the quarantine under the batch's id.  Progress lives in the
stream's checkpoint, so after a stop the query resumes with the first
unprocessed file.  A batch replayed after a failure rewrites the same
buckets with the same rows and overwrites its own quarantine folder, so no
row is lost or applied twice.  Because the merge keeps the newest delivery
per (symbol, day) whatever the order of arrival, the final store does not
depend on how the files were split into batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from barlake import schemas
from barlake.operators import bars as bar_ops
from barlake.operators.incremental import IncrementalLake, merge_into_store


def staged_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Staged bar lines arriving as Parquet files under ``source``."""
    reader = spark.readStream.schema(schemas.PRICE_BARS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def ingest_batch(lake: IncrementalLake):
    """The micro-batch function: upsert accepted lines, quarantine rejected ones."""

    def run(batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        # The batch is read twice (quarantine and merge); its lineage is only
        # the source files, so caching it is enough to read them once.
        lines = batch.persist()
        try:
            bar_ops.rejected_lines(lines).write.mode("overwrite").parquet(
                f"{lake.quarantine}/epoch={epoch_id}"
            )
            merge_into_store(spark, lake, bar_ops.accepted_lines(lines))
        finally:
            lines.unpersist()

    return run


def start_bar_ingest(
    spark: SparkSession,
    source: str,
    lake: IncrementalLake,
    checkpoint: str,
    available_now: bool = False,
    processing_time: str | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start the ingest stream from ``source`` into ``lake``'s bars store."""
    writer = (
        staged_stream(spark, source, max_files_per_trigger)
        .writeStream.foreachBatch(ingest_batch(lake))
        .option("checkpointLocation", checkpoint)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def read_quarantine(spark: SparkSession, lake: IncrementalLake) -> DataFrame:
    """Rejected lines of every processed batch."""
    return spark.read.parquet(lake.quarantine).select(*schemas.STAGED_COLUMNS, "reason")
