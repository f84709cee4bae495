"""Incremental ingest: what to fetch, what came back, and how downloads went."""

from __future__ import annotations

import datetime as dt
import traceback
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barlake.functions import symbol_from_path
from barlake.operators.bars import in_period


def stored_symbols(staged: DataFrame) -> DataFrame:
    """Distinct symbols already stored: the symbol column, or the object name's stem."""
    sym = F.coalesce(F.col("symbol"), symbol_from_path("source_file", "first_dot"))
    return staged.select(sym.alias("symbol")).where(F.col("symbol").isNotNull()).distinct()


def pending_symbols(universe: DataFrame, stored: DataFrame) -> DataFrame:
    """Requested symbols with nothing stored yet; a rerun fetches only these.

    ``stored`` is a one-column table of stored symbols.  Repeated universe
    lines stay repeated; null symbols are never pending.
    """
    return universe.where(F.col("symbol").isNotNull()).join(
        stored.select("symbol"), "symbol", "left_anti"
    ).select("line_no", "symbol")


def valid_symbols(directory: DataFrame, bar_symbols: DataFrame) -> DataFrame:
    """Cleaned lines whose request spelling returned at least one bar.

    A semi-join: each line appears once however many bars match.
    """
    keys = bar_symbols.select(F.col("symbol").alias("nasdaq_symbol")).distinct()
    return directory.join(keys, "nasdaq_symbol", "left_semi").select(directory.columns)


def count_valid_symbols(valid: DataFrame) -> DataFrame:
    return valid.agg(F.count(F.lit(1)).alias("valid_count"))


def fetch_status_report(runs: DataFrame) -> DataFrame:
    """Each requested symbol's download outcome.

    The latest attempt is the greatest ``requested_at``, ties broken by the
    greatest ``fetch_id``; a grouped ``max`` over that ordering is combined
    map-side, so a symbol requested very often costs one partial row per task.
    """
    latest = F.max(F.struct("requested_at", "fetch_id", "status", "message"))
    return runs.groupBy("symbol").agg(
        latest.alias("latest"),
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(F.col("status") == "error").alias("errors"),
        F.count_if(F.col("status") == "empty").alias("empties"),
        F.max(F.when(F.col("status") == "ok", F.col("requested_at"))).alias("last_ok_at"),
    ).select(
        "symbol",
        F.col("latest.status").alias("latest_status"),
        F.col("latest.requested_at").alias("latest_at"),
        "attempts",
        "errors",
        "empties",
        "last_ok_at",
        F.col("latest.message").alias("latest_message"),
    )


STATUS_COLUMNS = [
    "symbol",
    "latest_status",
    "latest_at",
    "attempts",
    "errors",
    "empties",
    "last_ok_at",
]


def retry_queue(report: DataFrame) -> DataFrame:
    """Symbols whose latest attempt failed or came back empty, with its message."""
    return report.where(F.col("latest_status").isin("error", "empty")).select(
        "symbol", "latest_status", "latest_at", F.col("latest_message").alias("message")
    )


def utc_date(ts) -> F.Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_seconds(col) / 86400).cast("int"))


def fetch_success_by_month(runs: DataFrame) -> DataFrame:
    """Per UTC calendar month of attempts: outcomes and distinct symbols tried."""
    return runs.groupBy(F.trunc(utc_date("requested_at"), "month").alias("month")).agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(F.col("status") == "ok").alias("ok"),
        F.count_if(F.col("status") == "empty").alias("empty"),
        F.count_if(F.col("status") == "error").alias("error"),
        F.countDistinct("symbol").alias("symbols"),
    )


# Schema of what a history provider returns for one symbol, before tagging.
PROVIDER_SCHEMA = T.StructType(
    [
        T.StructField("Date", T.StringType(), True),
        T.StructField("Open", T.DoubleType(), True),
        T.StructField("High", T.DoubleType(), True),
        T.StructField("Low", T.DoubleType(), True),
        T.StructField("Close", T.DoubleType(), True),
        T.StructField("Adj Close", T.DoubleType(), True),
        T.StructField("Volume", T.DoubleType(), True),
    ]
)

# One output row per fetched bar, or one status-only row per symbol that
# returned nothing or failed (its bar columns are null).
FETCH_RESULT_SCHEMA = T.StructType(
    [
        T.StructField("symbol", T.StringType(), True),
        T.StructField("period", T.StringType(), True),
        T.StructField("status", T.StringType(), False),
        T.StructField("message", T.StringType(), True),
    ]
    + [T.StructField(f.name, f.dataType, True) for f in PROVIDER_SCHEMA.fields]
)

Provider = Callable[[str, str], pd.DataFrame | None]


def _fetch_partition(provider: Provider):
    columns = [f.name for f in FETCH_RESULT_SCHEMA.fields]
    bar_columns = [f.name for f in PROVIDER_SCHEMA.fields]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for symbol, period in zip(batch["symbol"], batch["period"]):
                try:
                    frame = provider(symbol, period)
                except Exception as exc:
                    message = "".join(traceback.format_exception_only(type(exc), exc)).strip()
                    yield pd.DataFrame([[symbol, period, "error", message] + [None] * len(bar_columns)], columns=columns)
                    continue
                if frame is None or len(frame) == 0:
                    yield pd.DataFrame([[symbol, period, "empty", None] + [None] * len(bar_columns)], columns=columns)
                    continue
                if "Date" not in frame.columns:  # frames may hold their dates in the index
                    frame = frame.rename_axis("Date").reset_index()
                lacking = [c for c in bar_columns if c not in frame.columns]
                if lacking:
                    message = f"no column {', '.join(lacking)}"
                    yield pd.DataFrame([[symbol, period, "error", message] + [None] * len(bar_columns)], columns=columns)
                    continue
                out = frame[bar_columns].copy()
                out["Date"] = out["Date"].astype(str)
                out.insert(0, "message", None)
                out.insert(0, "status", "ok")
                out.insert(0, "period", period)
                out.insert(0, "symbol", symbol)
                yield out[columns]

    return run


def fetch_history(
    symbols: DataFrame, provider: Provider, period: str = "max", parallelism: int | None = None
) -> DataFrame:
    """Expand a table of symbols into their daily bars through ``provider``.

    ``provider(symbol, period)`` returns a pandas frame with the columns of
    :data:`PROVIDER_SCHEMA` (or nothing).  A column ``period`` of ``symbols``
    asks for another period per symbol.  The symbols are spread over
    ``parallelism`` tasks, which bounds the number of concurrent requests.
    A symbol that raises or returns nothing yields one status row (``error``
    or ``empty``) and the others continue.  Task retries call the provider
    again, so callers write the result once and read it back from storage.
    """
    n = parallelism or symbols.sparkSession.sparkContext.defaultParallelism
    asked = F.col("period") if "period" in symbols.columns else F.lit(period)
    spread = symbols.select("symbol", asked.alias("period")).where(F.col("symbol").isNotNull()).repartition(n, "symbol")
    return spread.mapInPandas(_fetch_partition(provider), FETCH_RESULT_SCHEMA)


# Periods an update may request, shortest first.
UPDATE_PERIODS = ["5d", "1mo", "3mo", "6mo", "1y", "2y", "5y", "10y"]


def update_requests(symbols: DataFrame, accepted: DataFrame, as_of: dt.date) -> DataFrame:
    """What to request so that each symbol's stored history reaches ``as_of``.

    ``symbols`` lists the symbols wanted, ``accepted`` the stored lines.  Returns
    ``symbol`` and ``period``, one row per distinct symbol: ``max`` for one with
    nothing stored, otherwise the shortest period that holds its last stored
    day, so that no day between is missed.  Symbols that already reach
    ``as_of`` are left out.
    """
    last = accepted.groupBy("symbol").agg(F.max("transaction_date").alias("last"))
    wanted = symbols.select("symbol").where(F.col("symbol").isNotNull()).distinct().join(last, "symbol", "left")
    period = F.coalesce(*(F.when(in_period("last", p, as_of), F.lit(p)) for p in UPDATE_PERIODS), F.lit("max"))
    return wanted.where(F.col("last").isNull() | (F.col("last") < F.lit(as_of))).select("symbol", period.alias("period"))


def fetch_log_consistency(runs: DataFrame, staged: DataFrame) -> DataFrame:
    """Disagreements between the attempt log and the staged lines, per attempt id.

    ``ok_without_lines``: an attempt logged ``ok`` whose id tags no staged
    line.  ``lines_without_attempt``: staged lines tagged with an id the log
    does not have.  ``lines_from_failed_attempt``: staged lines tagged with
    an attempt logged ``error`` or ``empty``.  Lines are first counted per
    attempt id (combined map-side), so the comparison joins two tables with
    one row per attempt.
    """
    lines = staged.where(F.col("fetch_id").isNotNull()).groupBy("fetch_id").agg(
        F.count(F.lit(1)).alias("lines"), F.max("symbol").alias("line_symbol")
    )
    log = runs.select("fetch_id", "symbol", "status")
    both = log.join(lines, "fetch_id", "full")
    issue = (
        F.when(F.col("status").isNull(), F.lit("lines_without_attempt"))
        .when((F.col("status") == "ok") & F.col("lines").isNull(), F.lit("ok_without_lines"))
        .when(F.col("status").isin("error", "empty") & F.col("lines").isNotNull(), F.lit("lines_from_failed_attempt"))
    )
    return (
        both.withColumn("issue", issue)
        .where(F.col("issue").isNotNull())
        .select(
            "fetch_id",
            F.coalesce("symbol", "line_symbol").alias("symbol"),
            "issue",
            F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"),
        )
    )
