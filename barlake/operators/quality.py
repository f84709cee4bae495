"""Data-quality checks.  Each returns the offending rows: an empty result passes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake.functions import is_blank, parse_trade_date
from barlake.schemas import (
    DIRECTORY_TEXT_COLUMNS,
    DIRECTORY_TEXT_MAX_LENGTH,
    STAGED_COLUMNS,
    SYMBOL_MAX_LENGTH,
)


def check_unique(df: DataFrame, *columns: str, name: str = "occurrences") -> DataFrame:
    """Value combinations that occur more than once; rows with a null key are ignored."""
    cols = list(columns)
    return (
        df.dropna(subset=cols)
        .groupBy(*cols)
        .agg(F.count(F.lit(1)).alias(name))
        .where(F.col(name) > 1)
    )


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` is null (empty text is not null)."""
    if column not in df.columns:
        raise ValueError(f"no column {column!r}; expected one of {df.columns}")
    return df.where(F.col(column).isNull())


def _explode_rules(df: DataFrame, keep: list[str], rules: list[tuple[str, object]]) -> DataFrame:
    """One row per input row and broken rule, from (rule name, condition) pairs."""
    flags = F.filter(
        F.array(*[F.when(cond, F.lit(name)) for name, cond in rules]),
        lambda x: x.isNotNull(),
    )
    return df.select(*keep, F.explode(flags).alias("rule"))


def _broken(cond):
    """A rule is broken only when its condition is known to be true."""
    return F.coalesce(cond, F.lit(False))


def bar_contract_violations(staged: DataFrame) -> DataFrame:
    """Staged lines that break the declared bar table.

    Rules: ``date`` (the trade date does not parse), ``symbol_missing``
    (null or blank symbol column), ``symbol_length`` (over 10 characters),
    ``volume`` (negative or not a whole number), ``price`` (a negative or NaN
    open, high, low, close or adjusted close).  A line may break several.
    """
    v = F.col("volume")
    prices = ["open", "high", "low", "close", "adj_close"]
    price_bad = F.lit(False)
    for p in prices:
        price_bad = price_bad | _broken((F.col(p) < 0) | F.isnan(F.col(p)))
    rules = [
        ("date", parse_trade_date("trade_date").isNull()),
        ("symbol_missing", F.col("symbol").isNull() | _broken(is_blank("symbol"))),
        ("symbol_length", _broken(F.length("symbol") > SYMBOL_MAX_LENGTH)),
        ("volume", _broken(v.isNotNull() & ((v < 0) | F.isnan(v) | ((v % 1) != 0)))),
        ("price", price_bad),
    ]
    keep = ["source_file", "trade_date", "symbol", "fetch_id", "fetched_at"]
    return _explode_rules(staged, keep, rules)


def directory_contract_violations(directory: DataFrame) -> DataFrame:
    """Directory text values longer than the declared 255 characters.

    One row per line and offending column, with the length in characters.
    """
    entries = F.array(
        *[
            F.struct(F.lit(c).alias("column_name"), F.length(c).alias("length"))
            for c in DIRECTORY_TEXT_COLUMNS
        ]
    )
    long_ones = F.filter(entries, lambda e: e["length"] > DIRECTORY_TEXT_MAX_LENGTH)
    return directory.select("line_no", F.explode(long_ones).alias("e")).select(
        "line_no", "e.column_name", F.col("e.length").cast("int").alias("length")
    )


def ohlc_violations(bars: DataFrame) -> DataFrame:
    """Merged bars whose prices contradict each other or are not positive.

    Each rule is tested only when its inputs are present: ``high_below_low``,
    ``open_outside_range``, ``close_outside_range``, ``nonpositive_price``
    and ``negative_volume``.
    """
    o, h, l, c = F.col("open"), F.col("high"), F.col("low"), F.col("close")
    nonpositive = F.lit(False)
    for p in ["open", "high", "low", "close", "adj_close"]:
        nonpositive = nonpositive | _broken(F.col(p) <= 0)
    rules = [
        ("high_below_low", _broken(h < l)),
        ("open_outside_range", _broken(o < l) | _broken(o > h)),
        ("close_outside_range", _broken(c < l) | _broken(c > h)),
        ("nonpositive_price", nonpositive),
        ("negative_volume", _broken(F.col("volume") < 0)),
    ]
    return _explode_rules(bars, ["symbol", "transaction_date"], rules)


def repeated_lines(staged: DataFrame) -> DataFrame:
    """Staged lines delivered more than once, identical in every column, with ``copies``."""
    return (
        staged.groupBy(*STAGED_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )
