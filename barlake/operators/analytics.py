"""The dashboard's analytics models over the stock fact table.

Every per-symbol series here uses one window specification,
``partitionBy("symbol").orderBy("transaction_date")`` (:func:`series`), so a lag and two
moving frames plan as a single shuffle, a single sort and one window
operator.  A symbol's merged bars hold at most one row per trading day (times
the number of its directory lines), so each window partition stays bounded by
the length of the calendar, however many re-deliveries the raw data had.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barlake.functions import change_pct, month_start, spread, volume_change_pct


def series() -> Window:
    """Each symbol's bars in trading-day order."""
    return Window.partitionBy("symbol").orderBy("transaction_date")


# The dashboard's basket of large technology stocks.
MAANG = ["META", "AAPL", "AMZN", "NFLX", "GOOGL"]


def with_previous(bars: DataFrame, column: str = "volume", name: str | None = None) -> DataFrame:
    """Attach the value of ``column`` on the symbol's previous row, whatever the gap."""
    return bars.withColumn(name or f"previous_{column}", F.lag(column).over(series()))


def previous_volume(stock: DataFrame) -> DataFrame:
    """Each stock bar's volume and the volume of the symbol's previous bar."""
    return with_previous(stock.select("symbol", "transaction_date", "volume"))


def daily_performance(stock: DataFrame, volume_mode: str = "truncated") -> DataFrame:
    """Per bar: open-to-close percent change, high-low spread, volume change.

    ``volume_mode`` is ``"truncated"`` (whole-number ratio before the percent,
    as integer division gives) or ``"exact"``.
    """
    base = with_previous(
        stock.select("symbol", "transaction_date", "open", "close", "high", "low", "volume")
    )
    return base.select(
        "symbol",
        "transaction_date",
        "open",
        "close",
        "high",
        "low",
        "volume",
        change_pct("open", "close").alias("daily_change_pct"),
        spread("high", "low").alias("daily_spread"),
        volume_change_pct("volume", "previous_volume", volume_mode).alias(
            "volume_change_pct"
        ),
    )


def moving_averages(stock: DataFrame, windows: Iterable[int] = (20, 50)) -> DataFrame:
    """Trailing simple means of close over the last N rows, current row included.

    Early rows average what exists; a null close takes a slot but is not
    averaged; the mean is null when every close in the frame is null.
    """
    cols = [
        F.avg("close").over(series().rowsBetween(-(n - 1), 0)).alias(f"moving_avg_{n}")
        for n in windows
    ]
    return stock.select("symbol", "transaction_date", "close", *cols)


def monthly_summary(stock: DataFrame) -> DataFrame:
    """Per symbol and calendar month: mean close, total volume, mean high-low range."""
    return (
        stock.groupBy("symbol", month_start("transaction_date").alias("month"))
        .agg(
            F.avg("close").alias("avg_close_price"),
            F.sum("volume").cast("bigint").alias("total_volume"),
            F.avg(spread("high", "low")).alias("avg_daily_movement"),
        )
    )


def symbol_history(stock: DataFrame, symbol: str = "AAPL") -> DataFrame:
    """One symbol's bars without the adjusted close (exact, case-sensitive match)."""
    return stock.where(F.col("symbol") == F.lit(symbol)).select(
        "transaction_date", "open", "high", "low", "close", "volume", "symbol"
    )


def moving_average_series(stock: DataFrame, symbol: str = "AMZN") -> DataFrame:
    """One symbol's close and moving averages over its whole history.

    The symbol filter sits above the window on its partition key, so Catalyst
    pushes it down to the scan and only that symbol's rows are read.
    """
    return moving_averages(stock).where(F.col("symbol") == F.lit(symbol))


def basket_daily_change(stock: DataFrame, symbols: Iterable[str] = tuple(MAANG)) -> DataFrame:
    """Daily percent change of a basket of symbols."""
    wanted = list(symbols)
    return (
        daily_performance(stock)
        .where(F.col("symbol").isin(wanted))
        .select("symbol", "transaction_date", "daily_change_pct")
    )


def top_by_volume(stock: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` symbols with the greatest all-time volume, ranked; ties by symbol.

    The per-symbol totals are a partial-then-final aggregate; the top-n is a
    bounded ``TakeOrderedAndProject`` that keeps n rows per task.
    """
    totals = (
        stock.groupBy("symbol")
        .agg(F.sum("volume").cast("bigint").alias("total_volume"))
        .where(F.col("total_volume").isNotNull())
    )
    top = totals.orderBy(F.desc("total_volume"), F.asc("symbol")).limit(n)
    ranked = top.withColumn(
        "rank",
        F.row_number()
        .over(Window.orderBy(F.desc("total_volume"), F.asc("symbol")))
        .cast("int"),
    )
    return ranked.select("rank", "symbol", "total_volume")


def recent_daily_performance(
    stock: DataFrame, period: str, as_of, volume_mode: str = "truncated"
) -> DataFrame:
    """Daily performance over the whole history, then limited to a trailing period.

    Filtering after the window keeps the first in-period row's volume change
    measured against the bar before the period.
    """
    from barlake.operators.bars import in_period

    return daily_performance(stock, volume_mode).where(
        in_period("transaction_date", period, as_of)
    )


def adjusted_returns(stock: DataFrame) -> DataFrame:
    """Per bar: percent return of the adjusted close against the symbol's previous row.

    Adjusted closes fold later splits and distributions into earlier prices,
    so this return stays comparable across corporate actions where the raw
    close does not.  Null on a symbol's first row and when either adjusted
    close is missing or the previous one is 0.
    """
    from barlake.functions.columns import exact_pct_change, round_numeric

    base = with_previous(stock.select("symbol", "transaction_date", "adj_close"), "adj_close")
    return base.select(
        "symbol",
        "transaction_date",
        "adj_close",
        "previous_adj_close",
        round_numeric(exact_pct_change("adj_close", "previous_adj_close"), 2).alias("return_pct"),
    )


def rolling_volatility(stock: DataFrame, window: int = 20) -> DataFrame:
    """Per bar: sample standard deviation of the last ``window`` adjusted returns.

    The frame is this row and the ``window - 1`` rows before it of the same
    symbol; missing returns take a slot but are not counted, and the value
    is null until the frame holds two returns.  It shares the symbol series'
    single shuffle and sort with the returns it is computed from.
    """
    returns = adjusted_returns(stock).withColumn("r", F.col("return_pct").cast("double"))
    frame = series().rowsBetween(-(window - 1), 0)
    return returns.select(
        "symbol",
        "transaction_date",
        "return_pct",
        F.stddev_samp("r").over(frame).alias(f"volatility_{window}"),
    )


def weekly_bars(bars: DataFrame) -> DataFrame:
    """One bar per symbol and week, for long-range charts; weeks start on Monday.

    The open is that of the week's first day that has one, the close that of
    its last.  Null and NaN values are skipped; a column is null when nothing
    is left.
    """
    def present(c: str):
        return F.when(~F.isnan(c), F.col(c))

    def at_end(pick, c: str):
        return pick(F.when(present(c).isNotNull(), F.struct("transaction_date", c)))[c].alias(c)

    return bars.groupBy("symbol", F.trunc("transaction_date", "week").alias("week")).agg(
        at_end(F.min, "open"), F.max(present("high")).alias("high"), F.min(present("low")).alias("low"),
        at_end(F.max, "close"), F.sum("volume").alias("volume"), F.count(F.lit(1)).alias("bars"))
