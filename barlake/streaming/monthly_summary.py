"""Keep the per-stock monthly summary current as staged bars stream in.

Each micro-batch is merged into the bars store first, so a late or revised
delivery replaces the earlier values of its day however old the month is;
then the (symbol, month) pairs the batch touched are recomputed from the
store and replace their rows in the summary table.  No watermark drops late
rows: lateness only decides which months are re-emitted.  The directory is
a static table joined into every batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from barlake.operators import bars as bar_ops
from barlake.operators.incremental import (
    IncrementalLake,
    merge_into_store,
    refresh_monthly_summary,
)
from barlake.streaming.bar_ingest import staged_stream


def start_monthly_summary(
    spark: SparkSession,
    source: str,
    lake: IncrementalLake,
    directory: DataFrame,
    checkpoint: str,
    available_now: bool = False,
    processing_time: str | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Stream staged bar files into the store and keep the monthly summary current."""

    def run(batch: DataFrame, epoch_id: int) -> None:
        spark_ = batch.sparkSession
        lines = batch.persist()
        try:
            bar_ops.rejected_lines(lines).write.mode("overwrite").parquet(
                f"{lake.quarantine}/epoch={epoch_id}"
            )
            accepted = bar_ops.accepted_lines(lines).persist()
            merge_into_store(spark_, lake, accepted)
            refresh_monthly_summary(spark_, lake, directory, accepted)
            accepted.unpersist()
        finally:
            lines.unpersist()

    writer = (
        staged_stream(spark, source, max_files_per_trigger)
        .writeStream.foreachBatch(run)
        .option("checkpointLocation", checkpoint)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()
