"""Turn staged bar lines into the merged bars table.

A staged line is accepted when its trade date parses and it has a symbol
(its own column, or the object name for the older layout).  Rejected lines
go to a quarantine with a reason, so accepted plus rejected is always the
whole input.  Accepted lines are merged to one bar per (symbol, day): the
newest delivery wins.

The merge is a grouped ``max`` over (symbol, day).  Spark combines map-side
before the shuffle, so the many re-deliveries of popular symbols shrink
before they travel, and a hot symbol spreads over its trading days instead
of landing in one task.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlake.functions import is_blank, parse_trade_date, symbol_from_path
from barlake.schemas import BAR_COLUMNS, STAGED_COLUMNS

PRICE_COLUMNS = ["open", "high", "low", "close", "adj_close"]

# Order in which competing deliveries of one (symbol, day) are ranked:
# latest download first, then the highest attempt id (a missing id ranks
# lowest), then the greatest values, so the choice never depends on row order.
DELIVERY_RANK = ["fetched_at", "fetch_id", "open", "high", "low", "close", "adj_close", "volume"]


def resolved_symbol(symbol: Column | str = "symbol", source_file: Column | str = "source_file") -> Column:
    """The line's symbol column, or the object name's first-dot stem when it is blank.

    Null when neither gives a non-blank symbol.
    """
    sym = F.col(symbol) if isinstance(symbol, str) else symbol
    src = F.col(source_file) if isinstance(source_file, str) else source_file
    from_name = symbol_from_path(src, "first_dot")
    return F.when(~is_blank(sym), sym).when(~is_blank(from_name), from_name)


def with_bar_keys(staged: DataFrame) -> DataFrame:
    """Staged lines with the parsed ``transaction_date`` and resolved ``bar_symbol``."""
    return staged.withColumn("transaction_date", parse_trade_date("trade_date")).withColumn(
        "bar_symbol", resolved_symbol()
    )


def accepted_lines(staged: DataFrame) -> DataFrame:
    """Accepted staged lines in bar shape, one per line (no merge yet).

    Carries ``fetched_at``, ``fetch_id`` and ``source_file`` beside the eight
    bar columns, for delivery-level analyses.
    """
    keyed = with_bar_keys(staged)
    return keyed.where(
        F.col("transaction_date").isNotNull() & F.col("bar_symbol").isNotNull()
    ).select(
        "transaction_date",
        *PRICE_COLUMNS,
        # Volumes arrive as doubles; one that is NaN or out of range reads as
        # null instead of failing the load (the bar contract check reports it).
        F.col("volume").try_cast("bigint").alias("volume"),
        F.col("bar_symbol").alias("symbol"),
        "fetch_id",
        "fetched_at",
        "source_file",
    )


def rejected_lines(staged: DataFrame) -> DataFrame:
    """Staged lines the load rejects, unchanged, with ``reason``.

    ``bad_date`` when the trade date is missing or does not parse (stray
    header lines, empty or impossible dates); otherwise ``no_symbol``.
    """
    keyed = with_bar_keys(staged)
    reason = F.when(F.col("transaction_date").isNull(), F.lit("bad_date")).when(
        F.col("bar_symbol").isNull(), F.lit("no_symbol")
    )
    return (
        keyed.withColumn("reason", reason)
        .where(F.col("reason").isNotNull())
        .select(*STAGED_COLUMNS, "reason")
    )


def newest_delivery(lines: DataFrame, within: Iterable[str] = (), also: Iterable[Column] = ()) -> DataFrame:
    """One bar per (symbol, transaction_date): the newest delivery wins.

    ``lines`` needs the eight bar columns plus ``fetched_at`` and
    ``fetch_id``.  Ties after the download time and attempt id go to the
    greatest values; identical lines count once.  The result does not depend
    on input order, and merging the result again with the same input
    changes nothing.

    ``within`` names columns that follow from a bar's symbol and day, by which
    ``lines`` may already lie together; ``also`` are further aggregates of a
    bar's lines.  Both are returned after the bar's own columns.
    """
    ranked = F.struct(*[F.col(c) for c in DELIVERY_RANK])
    keys = ["symbol", "transaction_date"]
    merged = lines.groupBy(*keys, *within).agg(F.max(ranked).alias("best"), *also)
    return merged.select(
        "transaction_date",
        *[F.col(f"best.{c}").alias(c) for c in PRICE_COLUMNS],
        F.col("best.volume").alias("volume"),
        "symbol",
        F.col("best.fetched_at").alias("fetched_at"),
        F.col("best.fetch_id").alias("fetch_id"),
        *[c for c in merged.columns if c not in (*keys, "best")],
    )


def load_bars(staged: DataFrame) -> DataFrame:
    """Merged bars table from staged lines: the eight bar columns."""
    return newest_delivery(accepted_lines(staged)).select(BAR_COLUMNS)


def merge_bars(stored: DataFrame, staged: DataFrame) -> DataFrame:
    """Merge newly staged lines into a stored bars table that keeps delivery columns.

    ``stored`` holds the eight bar columns plus ``fetched_at`` and
    ``fetch_id`` (as written by the ingest jobs).  A key's newer delivery
    replaces the older; other keys pass through untouched.
    """
    fresh = accepted_lines(staged).drop("source_file")
    return newest_delivery(stored.select(fresh.columns).unionByName(fresh))


# Trailing periods a download can request, and how far back each reaches.
PERIOD_DAYS = {"1d": 1, "5d": 5}
PERIOD_MONTHS = {"1mo": 1, "3mo": 3, "6mo": 6, "1y": 12, "2y": 24, "5y": 60, "10y": 120}
PERIODS = ["1d", "5d", "1mo", "3mo", "6mo", "1y", "2y", "5y", "10y", "ytd", "max"]


def period_start_exclusive(period: str, as_of: Column) -> Column | None:
    """Exclusive lower bound of a trailing period ending on ``as_of``; None for 'max'."""
    if period in PERIOD_DAYS:
        return F.date_sub(as_of, PERIOD_DAYS[period])
    if period in PERIOD_MONTHS:
        return F.add_months(as_of, -PERIOD_MONTHS[period])
    if period == "ytd":
        return F.date_sub(F.trunc(as_of, "year"), 1)
    if period == "max":
        return None
    raise ValueError(f"unknown period {period!r}; expected one of {PERIODS}")


def in_period(date: Column | str, period: str, as_of) -> Column:
    """True when ``date`` lies in (as_of minus period, as_of].

    Months clamp at month ends (31 March minus 1mo is the end of February);
    'ytd' starts on 1 January of as_of's year; 'max' keeps all dates up to
    as_of.
    """
    d = F.col(date) if isinstance(date, str) else date
    end = F.to_date(F.lit(str(as_of)))
    start = period_start_exclusive(period, end)
    cond = d <= end
    if start is not None:
        cond = cond & (d > start)
    return cond


def may_be_of_symbols(symbols: Iterable[str]) -> Column:
    """True for every staged line of these symbols, and few others.

    A test on the raw column that Parquet scans can use to skip row groups; the
    exact match follows on the merged bars.  Lines without a symbol of their own
    (null, empty or white space, which sorts before ``!``) may be of any.
    """
    own = F.col("symbol")
    return own.isin(sorted(set(symbols))) | own.isNull() | (own < "!")


def may_fall_in_period(period: str, as_of) -> Column:
    """True for every staged line whose day lies in the period, and few others.

    Dates are compared as text, as they arrive; those after white space may be any.
    """
    day, end = F.col("trade_date"), F.to_date(F.lit(str(as_of)))
    start = period_start_exclusive(period, end)
    inside = day < F.date_format(F.date_add(end, 1), "yyyy-MM-dd")
    if start is not None:
        inside = inside & (day > F.date_format(start, "yyyy-MM-dd"))
    return inside | (day < "!")


def filter_period(bars: DataFrame, period: str, as_of) -> DataFrame:
    """Bars whose transaction_date lies in the trailing ``period`` ending on ``as_of``."""
    return bars.where(in_period("transaction_date", period, as_of))
