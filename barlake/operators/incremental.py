"""Incremental refresh of the bars store and the models built on it.

Deliveries are applied once: a ledger records each delivery (object, attempt
id, download time) with the number and a digest of the lines merged, and a
rerun skips those it finds unchanged.  A delivery that has gained lines since
is applied again.  Only what new deliveries touch is recomputed:

* the bars store rewrites the hash buckets of the symbols delivered;
* the monthly summary recomputes the (symbol, month) pairs with a changed bar;
* the moving averages recompute each changed symbol from its earliest changed
  day onward, seeded with the 49 stock rows before that day.

Every step is a pure function of the stored bars, so applying a delivery
twice (after a crash between a write and the ledger update) gives the same
tables as applying it once.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barlake.functions import month_start
from barlake.operators import analytics, bars as bar_ops, facts
from barlake.schemas import BAR_COLUMNS, BARS, STAGED_COLUMNS
from barlake.sinks.buckets import (
    BUCKET,
    bucket_count,
    bucket_of,
    read_buckets,
    read_table,
    replace_keys,
    touched_buckets,
    write_buckets,
)

DELIVERY_KEY = ["source_file", "fetch_id", "fetched_at"]
STORE_COLUMNS = BAR_COLUMNS + ["fetched_at", "fetch_id"]
_VALUES = [c for c in BAR_COLUMNS if c not in ("symbol", "transaction_date")]

# At most so many tasks write one bucket of the bars store.
_PARTS_PER_BUCKET = 32


@dataclass
class IncrementalLake:
    """Locations of the incrementally maintained tables."""

    root: str
    buckets: int = 64

    @property
    def bars(self) -> str:
        return f"{self.root.rstrip('/')}/bars"

    @property
    def ledger(self) -> str:
        return f"{self.root.rstrip('/')}/delivery_ledger"

    @property
    def changes(self) -> str:
        return f"{self.root.rstrip('/')}/changes"

    @property
    def quarantine(self) -> str:
        return f"{self.root.rstrip('/')}/quarantine"

    @property
    def monthly_summary(self) -> str:
        return f"{self.root.rstrip('/')}/monthly_summary"

    @property
    def moving_averages(self) -> str:
        return f"{self.root.rstrip('/')}/moving_averages"


def delivery_contents(staged: DataFrame) -> DataFrame:
    """Each delivery with the number of its lines and a digest of them, whatever their order."""
    digest = F.sum(F.xxhash64(*STAGED_COLUMNS).cast("decimal(20,0)"))
    return staged.groupBy(DELIVERY_KEY).agg(F.count("*").alias("lines"), digest.alias("digest"))


def unapplied(spark: SparkSession, lake: IncrementalLake, staged: DataFrame) -> DataFrame:
    """Staged lines of deliveries that the ledger lacks or knows with other lines."""
    ledger = read_table(spark, lake.ledger)
    if ledger is None:
        return staged
    contents = delivery_contents(staged).persist()
    new = contents.join(ledger, [contents[c].eqNullSafe(ledger[c]) for c in contents.columns], "left_anti")
    unknown, all_of_them = new.count(), contents.count()
    contents.unpersist()
    # Mostly all deliveries are new, or none; then no line needs to be looked up.
    if unknown in (0, all_of_them):
        return staged if unknown else staged.limit(0)
    return staged.join(new, [staged[c].eqNullSafe(new[c]) for c in DELIVERY_KEY], "left_semi")


def read_quarantine(spark: SparkSession, lake: IncrementalLake) -> DataFrame:
    """The rejected lines of all deliveries applied, with the reason.

    A delivery applied again, after a stop or because it has gained lines,
    leaves its rejected lines in the folders of both runs.  A line therefore
    counts as often as in the run that holds most copies of it.
    """
    line = [*STAGED_COLUMNS, "reason"]
    per_run = spark.read.parquet(lake.quarantine).groupBy(*line, "run").agg(F.count("*").alias("copies"))
    return (
        per_run.groupBy(*line).agg(F.max("copies").alias("copies"))
        .select(*line, F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("copy")).drop("copy")
    )


def _newest_by_bucket(lines: DataFrame, buckets: int, also=()) -> DataFrame:
    """The newest delivery of each bar with its bucket, merged and dealt to the buckets in one shuffle.

    A bucket's days are dealt into parts, so that several tasks share a large bucket.
    """
    part = F.pmod(F.xxhash64("transaction_date"), F.lit(_PARTS_PER_BUCKET))
    dealt = lines.withColumn(BUCKET, bucket_of("symbol", buckets)).withColumn("_part", part).repartition(BUCKET, "_part")
    return bar_ops.newest_delivery(dealt, [BUCKET, "_part"], also).drop("_part")


@dataclass
class MergedBars:
    """New contents of the store's buckets that a delivery touches.

    ``rows`` carry their bucket and, as ``before``, the values stored so far.
    """

    rows: DataFrame
    touched: list[int]
    buckets: int


def merged_with_store(spark: SparkSession, lake: IncrementalLake, accepted: DataFrame) -> MergedBars:
    """Merge accepted lines with the stored bars of their buckets: a key's newer delivery wins."""
    n = bucket_count(spark, lake.bars, lake.buckets)
    touched = touched_buckets(accepted.select(bucket_of("symbol", n).alias(BUCKET)))
    rows = accepted.select(*STORE_COLUMNS, F.lit(False).alias("stored"))
    stored = read_buckets(spark, lake.bars, touched)
    if stored is not None:
        rows = stored.select(*STORE_COLUMNS, F.lit(True).alias("stored")).unionByName(rows)
    before = F.max(F.when(F.col("stored"), F.struct(*_VALUES))).alias("before")
    return MergedBars(_newest_by_bucket(rows, n, [before]), touched, n)


def merge_into_store(
    spark: SparkSession, lake: IncrementalLake, accepted: DataFrame, merged: MergedBars | None = None
) -> None:
    """Upsert accepted lines into the bars store, or what :func:`merged_with_store` made of them."""
    new = merged or merged_with_store(spark, lake, accepted)
    if new.touched:
        write_buckets(spark, lake.bars, new.rows.select(*STORE_COLUMNS, BUCKET), new.touched, new.buckets, dealt=True)


def changed_bars(merged: DataFrame) -> DataFrame:
    """The symbols and days whose stored bar is added or changed by a merge.

    Most re-deliveries repeat what is stored, and nothing needs to be
    recomputed for those.
    """
    same = F.struct(*_VALUES).eqNullSafe(F.col("before"))
    return merged.where(F.col("before").isNull() | ~same).select("symbol", "transaction_date")


def read_store(spark: SparkSession, lake: IncrementalLake) -> DataFrame:
    """The stored bars, in the eight bar columns."""
    return _stored_rows(spark, lake.bars, BARS)


def _stored_rows(spark: SparkSession, path: str, schema) -> DataFrame:
    """The columns of ``schema`` from the bucketed table at ``path``, which may be missing."""
    found, empty = read_buckets(spark, path), spark.createDataFrame([], schema)
    return empty if found is None else found.select(empty.columns)


def _store_rows_for(
    spark: SparkSession, lake: IncrementalLake, keys: DataFrame, columns: list[str] = BAR_COLUMNS
) -> DataFrame | None:
    """Stored bars of the symbols in ``keys``, reading only their buckets; None without any."""
    store = _store_buckets_for(spark, lake, keys)
    if store is None:
        return None
    return store.join(keys.select("symbol").distinct(), "symbol", "left_semi").select(columns)


def _store_buckets_for(spark: SparkSession, lake: IncrementalLake, keys: DataFrame) -> DataFrame | None:
    """All stored bars of the buckets that hold the symbols in ``keys``; None without any."""
    n = bucket_count(spark, lake.bars, lake.buckets)
    return read_buckets(spark, lake.bars, touched_buckets(keys.select(bucket_of("symbol", n).alias(BUCKET))))


def _changes_to_model(spark: SparkSession, lake: IncrementalLake, merged: DataFrame) -> DataFrame:
    """List the bars that a merge will change, and return them with those still listed.

    A run that stops between the merge and the models leaves its list behind,
    so the next run brings the models up to date for both.
    """
    changed_bars(merged).write.parquet(f"{lake.changes}/listed/run=r{uuid.uuid4().hex}")
    listed = spark.read.schema("symbol string, transaction_date date, run string").parquet(f"{lake.changes}/listed")
    done = read_table(spark, f"{lake.changes}/done")
    return listed if done is None else listed.join(done, "run", "left_anti")


def refresh_monthly_summary(
    spark: SparkSession, lake: IncrementalLake, directory: DataFrame, changed: DataFrame
) -> None:
    """Recompute the summary rows of the (symbol, month) pairs with a ``changed`` day."""
    if changed.isEmpty():
        return
    touched = changed.select("symbol", month_start("transaction_date").alias("month")).distinct()
    # Picked after the bars of a month are summed up, so that sums are moved
    # instead of bars; a short list of months still filters the bars first.
    bars = _store_buckets_for(spark, lake, touched).select(BAR_COLUMNS)
    fresh = analytics.monthly_summary(facts.stock_bars(bars, directory)).join(touched, ["symbol", "month"], "left_semi")
    replace_keys(spark, lake.monthly_summary, fresh, touched, ["symbol", "month"], "symbol", lake.buckets)


def refresh_moving_averages(
    spark: SparkSession, lake: IncrementalLake, directory: DataFrame, changed: DataFrame
) -> None:
    """Recompute each symbol's moving averages from its earliest ``changed`` day."""
    if changed.isEmpty():
        return
    start = changed.groupBy("symbol").agg(F.min("transaction_date").alias("from_date"))
    stock = facts.stock_bars(_store_rows_for(spark, lake, start), directory).join(start, "symbol")
    tail = stock.where(F.col("transaction_date") >= F.col("from_date"))
    # The 49 rows before the first recomputed day fill the longest frame.
    before = stock.where(F.col("transaction_date") < F.col("from_date"))
    latest_first = Window.partitionBy("symbol").orderBy(F.desc("transaction_date"))
    seed = before.withColumn("_back", F.row_number().over(latest_first)).where(F.col("_back") <= 49).drop("_back")
    recomputed = analytics.moving_averages(tail.unionByName(seed).drop("from_date")).join(
        start, "symbol"
    ).where(F.col("transaction_date") >= F.col("from_date")).drop("from_date")

    def from_start(existing, touched):
        return (existing["symbol"] == touched["symbol"]) & (
            existing["transaction_date"] >= touched["from_date"]
        )

    replace_keys(
        spark, lake.moving_averages, recomputed, start, ["symbol"], "symbol", lake.buckets, from_start
    )


def apply_deliveries(
    spark: SparkSession,
    lake: IncrementalLake,
    staged: DataFrame,
    directory: DataFrame,
    models: tuple[str, ...] = ("monthly_summary", "moving_averages"),
) -> int:
    """Apply new staged deliveries to the store and the chosen models.

    Deliveries that the ledger knows with the same lines are skipped.
    Rejected lines go to the quarantine (:func:`read_quarantine`).  Returns the number of staged lines applied.
    """
    # New lines and their accepted part are each read several times below;
    # their lineage is only the staged input and the ledger, which the
    # refresh appends to but never rewrites, so caching them is enough.
    new = unapplied(spark, lake, staged).persist()
    count = new.count()
    if count == 0:
        new.unpersist()
        return 0
    accepted = bar_ops.accepted_lines(new).persist()
    contents = delivery_contents(new)
    # The quarantine folder of a run is named by a hash of what it applies,
    # so applying the same lines again rewrites the same folder.
    run_key = contents.agg(F.bit_xor(F.xxhash64(*contents.columns))).first()[0]
    bar_ops.rejected_lines(new).write.mode("overwrite").parquet(f"{lake.quarantine}/run={run_key}")
    merged = merged_with_store(spark, lake, accepted)
    if models:
        # Read for the changes, which are listed before the store has them, and for the store.
        merged.rows.persist()
        changed = _changes_to_model(spark, lake, merged.rows)
    merge_into_store(spark, lake, accepted, merged)
    merged.rows.unpersist()
    if "monthly_summary" in models:
        refresh_monthly_summary(spark, lake, directory, changed)
    if "moving_averages" in models:
        refresh_moving_averages(spark, lake, directory, changed)
    if models:
        changed.select("run").distinct().write.mode("append").parquet(f"{lake.changes}/done")
    contents.write.mode("append").parquet(lake.ledger)
    accepted.unpersist()
    new.unpersist()
    return count


def initialize(spark: SparkSession, lake: IncrementalLake, staged: DataFrame, directory: DataFrame) -> None:
    """Build the store, the models and the ledger in full from ``staged``.

    The first load of an empty lake; later deliveries go through
    :func:`apply_deliveries`.
    """
    from barlake.session import checkpointed

    n = bucket_count(spark, lake.bars, lake.buckets)
    merged = checkpointed(_newest_by_bucket(bar_ops.accepted_lines(staged).drop("source_file"), n))
    write_buckets(spark, lake.bars, merged.select(*STORE_COLUMNS, BUCKET), list(range(n)), n, dealt=True)
    for frame, path in [
        (analytics.monthly_summary(facts.stock_bars(merged, directory)), lake.monthly_summary),
        (analytics.moving_averages(facts.stock_bars(merged, directory)), lake.moving_averages),
    ]:
        n = bucket_count(spark, path, lake.buckets)
        write_buckets(spark, path, frame.withColumn(BUCKET, bucket_of("symbol", n)), list(range(n)), n)
    bar_ops.rejected_lines(staged).write.mode("overwrite").parquet(f"{lake.quarantine}/run=initial")
    delivery_contents(staged).write.mode("overwrite").parquet(lake.ledger)


def read_monthly_summary(spark: SparkSession, lake: IncrementalLake) -> DataFrame:
    return _stored_rows(spark, lake.monthly_summary, "symbol string, month date, avg_close_price double, "
                        "total_volume long, avg_daily_movement double")


def read_moving_averages(spark: SparkSession, lake: IncrementalLake) -> DataFrame:
    return _stored_rows(spark, lake.moving_averages, "symbol string, transaction_date date, close double, "
                        "moving_avg_20 double, moving_avg_50 double")
