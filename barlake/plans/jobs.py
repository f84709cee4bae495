"""The whole batch jobs of a refresh, in the order a scheduler runs them.

1. :func:`extract_symbol_directory` - clean the directory and stage it as CSV.
2. :func:`download_history` - pick a batch of symbols, skip those already
   stored, fetch the rest through a provider and stage their lines and the
   attempt records as Parquet.
3. :func:`load_warehouse_tables` - merge staged lines into bars and write the
   stock, ETF and directory tables with their declared schemas.
4. :func:`build_analytics_models` - rebuild the dashboard's models from the
   stock table.

Each job passes data to the next only through storage, so a failed job can
be rerun on its own.  All locations are arguments.
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake import schemas
from barlake.operators import analytics, bars as bar_ops, directory as dir_ops, facts, ingest, quality, versions
from barlake.session import work_dir
from barlake.sinks import files as file_sinks
from barlake.sinks import jdbc as jdbc_sinks
from barlake.sinks import tables as table_sinks
from barlake.sources.files import read_staged_directory

log = logging.getLogger("barlake.jobs")


# --- 1. directory -------------------------------------------------------------


def extract_symbol_directory(listings: DataFrame, staged_uri: str) -> tuple[DataFrame, int]:
    """Drop test listings, stage the cleaned directory as CSV, count its symbols.

    The staged copy replaces the previous one.  Returns the cleaned lines and
    the number of non-null symbols kept.
    """
    cleaned = dir_ops.drop_test_issues(listings)
    file_sinks.write_csv(cleaned, staged_uri)
    kept = dir_ops.count_symbols(cleaned).first()["symbol_count"]
    log.info("directory staged at %s with %d symbols", staged_uri, kept)
    return cleaned, kept


def read_staged_directory_inferred(spark: SparkSession, staged_uri: str) -> DataFrame:
    """The staged directory as the load job reads it: header and inferred types."""
    return read_staged_directory(spark, staged_uri, infer=True)


# --- 2. download ------------------------------------------------------------------


@dataclass
class DownloadResult:
    """Where a download run staged its lines and attempt records."""

    staged_path: str
    runs_path: str
    requested: int


@dataclass
class TableProvider:
    """A provider that serves history from another lake's staged lines.

    Used for backfills from a mirror: the fetch becomes a join of the
    requested symbols with ``history`` (staged lines with ``trade_date`` and
    a symbol), run entirely in Spark.  Symbols the mirror lacks come back
    with status ``empty``.
    """

    history: DataFrame
    as_of: dt.date | None = None

    def fetch(self, symbols: DataFrame, period: str = "max") -> DataFrame:
        """One line per requested symbol and day of its period, as last delivered.

        A column ``period`` of ``symbols`` asks for another period per symbol.
        Periods end on ``as_of``, or on the newest day that the mirror holds.
        The requests, one row per symbol and period, are sent to the history,
        which stays where its merge left it.
        """
        asked = F.col("period") if "period" in symbols.columns else F.lit(period)
        wanted = symbols.select("symbol", asked.alias("period")).where(F.col("symbol").isNotNull()).distinct()
        lines = bar_ops.accepted_lines(self.history)
        as_of = self.as_of or lines.agg(F.max("transaction_date")).first()[0]
        bars = bar_ops.load_bars(self.history).withColumnRenamed("symbol", "_symbol")
        inside = F.lit(False)
        for p in bar_ops.PERIODS:
            inside = inside | ((F.col("period") == p) & bar_ops.in_period("transaction_date", p, as_of))
        asked_for = (F.col("symbol") == F.col("_symbol")) & inside
        days = lines.select(F.col("symbol").alias("_symbol"), "transaction_date")
        held = days.join(F.broadcast(wanted), asked_for).select("symbol", "period").distinct()
        missing = wanted.join(held, ["symbol", "period"], "left_anti")
        got = bars.join(F.broadcast(wanted), asked_for).unionByName(missing, allowMissingColumns=True)
        return got.select(
            "symbol",
            "period",
            F.when(F.col("_symbol").isNull(), "empty").otherwise("ok").alias("status"),
            F.lit(None).cast("string").alias("message"),
            F.col("transaction_date").cast("string").alias("Date"),
            F.col("open").alias("Open"),
            F.col("high").alias("High"),
            F.col("low").alias("Low"),
            F.col("close").alias("Close"),
            F.col("adj_close").alias("Adj Close"),
            F.col("volume").cast("double").alias("Volume"),
        )


def table_provider(history: DataFrame, as_of: dt.date | None = None) -> TableProvider:
    return TableProvider(history, as_of)


def download_history(
    spark: SparkSession,
    directory: DataFrame,
    stored_lines: DataFrame | None,
    provider,
    lake_root: str,
    offset: int = 0,
    limit: int | None = None,
    period: str = "max",
    run_at: dt.datetime | None = None,
) -> DownloadResult:
    """Fetch and stage the history of one batch of not-yet-stored symbols.

    The batch is ``limit`` request symbols from ``offset`` in directory order
    (all of them when ``limit`` is None or 0).  Symbols with anything in
    ``stored_lines`` are skipped, so a rerun fetches only what is missing.
    ``provider`` is a per-symbol callable (see :func:`ingest.fetch_history`)
    or a :class:`TableProvider`.
    Each fetched line is tagged with its symbol, attempt id and download time
    and appended under ``lake_root/price_bars``; one record per attempt goes
    to ``lake_root/fetch_runs``.
    """
    batch = dir_ops.slice_symbols(dir_ops.symbol_universe(directory), offset, limit)
    if stored_lines is not None:
        todo = ingest.pending_symbols(batch, ingest.stored_symbols(stored_lines))
    else:
        todo = batch.where(F.col("symbol").isNotNull()).select("line_no", "symbol")
    requests = todo.select("symbol", F.lit(period).alias("period")).distinct()
    return fetch_and_stage(spark, requests, provider, lake_root, run_at)


def fetch_and_stage(
    spark: SparkSession, requests: DataFrame, provider, lake_root: str, run_at: dt.datetime | None = None
) -> DownloadResult:
    """Ask ``provider`` for every ``symbol`` and ``period``; stage its lines and log each request.

    The provider's result is written once and every later step reads that
    copy, so task retries never reach the provider twice for the same stored
    rows.
    """
    run_at = run_at or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(provider, TableProvider):
        fetched = provider.fetch(requests)
    else:
        fetched = ingest.fetch_history(requests, provider)

    run_id = uuid.uuid4().hex[:12]
    raw_path = f"{lake_root.rstrip('/')}/fetched/run={run_id}"
    fetched.write.mode("overwrite").parquet(raw_path, compression="zstd")
    result = spark.read.parquet(raw_path)

    # Attempt ids: a per-run base plus a dense number per symbol, assigned
    # from the stored copy so retries cannot renumber them.
    attempts = dir_ops.ordered_positions(
        result.select("symbol").distinct(), "symbol"
    ).select("symbol", (F.lit(int(run_at.timestamp()) * 1_000_000) + F.col("position")).alias("fetch_id"))
    outcome = result.groupBy("symbol", "period").agg(
        F.max("status").alias("status"), F.max("message").alias("message")
    )
    runs = outcome.join(attempts, "symbol").select(
        "fetch_id",
        "symbol",
        F.col("period").alias("requested_period"),
        F.lit(run_at).cast("timestamp").alias("requested_at"),
        "status",
        "message",
    )
    runs_path = f"{lake_root.rstrip('/')}/fetch_runs"
    runs.write.mode("append").parquet(runs_path)

    lines = result.where(F.col("status") == "ok").join(attempts, "symbol").select(
        F.concat(F.lit("symbol_hist/"), F.col("symbol")).alias("source_file"),
        F.col("Date").alias("trade_date"),
        F.col("Open").alias("open"),
        F.col("High").alias("high"),
        F.col("Low").alias("low"),
        F.col("Close").alias("close"),
        F.col("Adj Close").alias("adj_close"),
        F.col("Volume").alias("volume"),
        "symbol",
        "fetch_id",
        F.lit(run_at).cast("timestamp").alias("fetched_at"),
    )
    staged_path = f"{lake_root.rstrip('/')}/price_bars"
    lines.write.mode("append").parquet(staged_path, compression="zstd")
    requested = spark.read.parquet(runs_path).where(
        F.col("requested_at") == F.lit(run_at).cast("timestamp")
    ).count()
    return DownloadResult(staged_path, runs_path, requested)


def update_price_history(
    spark: SparkSession,
    directory: DataFrame,
    provider,
    lake_root: str,
    as_of: dt.date,
    run_at: dt.datetime | None = None,
) -> DataFrame:
    """Bring every listed symbol's stored history up to ``as_of``.

    Symbols with nothing stored are requested in full, the others only for the
    shortest period that closes their gap (:func:`ingest.update_requests`).
    Returned lines are staged next to the stored ones; as the newest delivery
    they replace the stored bars of their days, and all other bars stay.  A
    request that fails is logged and the others go on, so the next run asks for
    it again.  Returns the merged bars after the update.
    """
    from barlake.sinks.buckets import read_table

    stored = read_table(spark, f"{lake_root.rstrip('/')}/price_bars")
    if stored is None:
        stored = spark.createDataFrame([], schemas.PRICE_BARS)
    requests = ingest.update_requests(dir_ops.symbol_universe(directory), bar_ops.accepted_lines(stored), as_of)
    staged = fetch_and_stage(spark, requests, provider, lake_root, run_at).staged_path
    return bar_ops.load_bars(spark.read.schema(schemas.PRICE_BARS).parquet(staged))


# --- 3. warehouse load ---------------------------------------------------------------


@dataclass
class WarehouseTables:
    """Names of the tables a load writes."""

    stock: str
    etf: str
    symbols: str


def warehouse_tables(database: str | None = None, suffix: str = "") -> WarehouseTables:
    prefix = f"{database}." if database else ""
    return WarehouseTables(
        f"{prefix}stock_data{suffix}", f"{prefix}etf_data{suffix}", f"{prefix}symbols{suffix}"
    )


def fact_rows_within_contract(bars: DataFrame) -> DataFrame:
    """Bars that fit the declared fact table: date and symbol present, symbol length."""
    return bars.where(
        F.col("transaction_date").isNotNull()
        & F.col("symbol").isNotNull()
        & (F.length("symbol") <= schemas.SYMBOL_MAX_LENGTH)
    )


def directory_rows_within_contract(directory: DataFrame) -> DataFrame:
    """Directory lines whose text values all fit the declared 255 characters."""
    long_lines = quality.directory_contract_violations(directory).select("line_no").distinct()
    return directory.join(long_lines, "line_no", "left_anti")


def load_warehouse_tables(
    spark: SparkSession,
    directory: DataFrame,
    staged: DataFrame,
    tables: WarehouseTables,
    location: str | None = None,
) -> DataFrame:
    """Merge staged lines and write the stock, ETF and directory tables.

    Rows that break the declared types, NOT NULL columns or text lengths are
    left out before writing (the quality checks report them).  The merged
    bars are checkpointed once, so the two fact tables are cut from one
    merge instead of merging twice.  Returns the written fact rows read back,
    tagged with ``target_table``.
    """
    from barlake.session import checkpointed

    merged = checkpointed(bar_ops.load_bars(staged))
    valid = fact_rows_within_contract(merged)
    loc = (lambda name: f"{location.rstrip('/')}/{name}") if location else (lambda name: None)
    table_sinks.write_fact_table(facts.stock_bars(valid, directory), tables.stock, loc("stock_data"))
    table_sinks.write_fact_table(facts.etf_bars(valid, directory), tables.etf, loc("etf_data"))
    table_sinks.write_directory_table(
        directory_rows_within_contract(directory).select(schemas.DIRECTORY_COLUMNS),
        tables.symbols,
        loc("symbols"),
    )
    return spark.table(tables.stock).select(
        *schemas.BAR_COLUMNS, F.lit("stock_data").alias("target_table")
    ).unionByName(
        spark.table(tables.etf).select(*schemas.BAR_COLUMNS, F.lit("etf_data").alias("target_table"))
    )


# --- 4. models ------------------------------------------------------------------------


def dashboard_models(stock: DataFrame) -> dict[str, DataFrame]:
    """The dashboard's models by table name, from the stock table."""
    return {
        "daily_stock_performance": analytics.daily_performance(stock),
        "moving_averages": analytics.moving_averages(stock),
        "monthly_summary": analytics.monthly_summary(stock),
        "aapl": analytics.symbol_history(stock, "AAPL"),
    }


def build_models_in_database(
    spark: SparkSession,
    url: str,
    properties: dict | None = None,
    source: str = "stock_data",
    connections: int = 8,
) -> None:
    """Rebuild the dashboard's models inside the relational database that it reads.

    The stock table is read once, in ranges of trading days over ``connections``
    connections, and kept in the shared work folder while the models are built
    from it.  Each model's table is replaced in full.
    """
    stock = jdbc_sinks.read_jdbc(spark, url, source, properties, "transaction_date", connections)
    kept = work_dir(spark, "database-stock")
    stock.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schemas.BARS.fields]).write.parquet(kept)
    for name, model in dashboard_models(spark.read.parquet(kept)).items():
        jdbc_sinks.replace_table(model, url, name, properties, jdbc_sinks.model_column_types(model), connections)


def build_analytics_models(
    spark: SparkSession,
    stock: DataFrame,
    database: str | None = None,
    location: str | None = None,
    buckets: int | None = None,
    suffix: str = "",
) -> DataFrame:
    """Rebuild the dashboard's model tables from the stock table.

    The stock rows are first stored bucketed by symbol and sorted by
    (symbol, transaction_date).  Every model keyed by symbol then reads
    that table without another shuffle: the daily performance and moving
    averages windows and the monthly aggregate all run bucket by bucket.
    Returns one row per model with its row count.
    """
    prefix = f"{database}." if database else ""
    loc = (lambda name: f"{location.rstrip('/')}/{name}") if location else (lambda name: None)
    n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    base = f"{prefix}stock_by_symbol{suffix}"
    table_sinks.materialize(
        stock.select(schemas.BAR_COLUMNS), base, loc("stock_by_symbol"),
        bucket_by="symbol", buckets=n, sort_by=["symbol", "transaction_date"],
    )
    counts = []
    for name, df in dashboard_models(spark.table(base)).items():
        table = f"{prefix}{name}{suffix}"
        table_sinks.materialize(df, table, loc(name))
        counts.append(spark.table(table).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("model"), "rows"))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


# --- versions of bars -----------------------------------------------------------------


def store_bar_versions(spark: SparkSession, staged: DataFrame, name: str, location: str | None = None) -> None:
    """Store every version of each staged bar as the table ``name``.

    The table is bucketed by symbol and day, which spreads a symbol with many
    revisions, and joins the table as of some moment (:func:`versions.bars_as_of`)
    with other bars without moving it.
    """
    keys = ["symbol", "transaction_date"]
    table_sinks.materialize(versions.bar_versions(bar_ops.accepted_lines(staged)), name, location, bucket_by=keys, sort_by=keys)


# --- the scheduled refresh ----------------------------------------------------------------


def run_refresh(
    spark: SparkSession,
    listings: DataFrame,
    provider,
    root: str,
    database: str | None = None,
    suffix: str = "",
    offset: int = 0,
    limit: int | None = None,
    period: str = "max",
) -> DataFrame:
    """One scheduled refresh: directory, download, warehouse load and models, in order.

    Every step reads what the step before it stored under ``root``: the
    staged directory CSV, the lake's staged lines (``root/lake``) and the
    warehouse tables.  Symbols already in the lake are not downloaded again,
    so a second run with nothing new fetches nothing and rebuilds the same
    tables.  Returns one row per stored output with its row count.
    """
    base = root.rstrip("/")
    extract_symbol_directory(listings, f"{base}/directory")
    directory = read_staged_directory(spark, f"{base}/directory", infer=False)
    lake = f"{base}/lake"
    from barlake.sinks.buckets import read_table

    stored = read_table(spark, f"{lake}/price_bars")
    result = download_history(spark, directory, stored, provider, lake, offset, limit, period)
    tables = warehouse_tables(database, suffix)
    load_warehouse_tables(spark, directory, spark.read.parquet(result.staged_path), tables, f"{base}/warehouse")
    models = build_analytics_models(
        spark, spark.table(tables.stock), database, f"{base}/models", suffix=suffix
    )

    def size(name: str, df: DataFrame) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("model"), "rows")

    stages = size("fetch_runs", spark.read.parquet(result.runs_path))
    stages = stages.unionByName(size("stock_data", spark.table(tables.stock)))
    stages = stages.unionByName(size("etf_data", spark.table(tables.etf)))
    return stages.unionByName(models)
