"""Holes inside stored histories.

A refresh that requests a short period after a long pause stores the newest days
only; the days between stay missing, as later refreshes look at the newest day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barlake.operators.analytics import series
from barlake.operators.bars import period_start_exclusive

# Periods a download may request to close a gap, shortest first.
CLOSING_PERIODS = ["5d", "1mo", "3mo", "6mo", "1y", "2y", "5y", "10y"]


def history_gaps(bars: DataFrame) -> DataFrame:
    """Runs of trading days inside a symbol's history on which it has no bar.

    ``bars`` has at most one row per symbol and day.  A trading day is one on
    which at least a tenth of the symbols whose history spans it have a bar.
    Returns ``symbol``, ``first_day``, ``last_day``, ``missing_days`` and
    ``period``, the shortest download, counted back from the newest bar of all,
    that reaches the gap.

    Each bar learns from the calendar how many trading days there were up to it,
    so a gap shows as a jump between neighbouring bars and no missing day
    becomes a row.
    """
    day = F.col("transaction_date")
    marked = bars.select("symbol", day, F.lag(day).over(series()).isNull().alias("opens"),
                         F.lead(day).over(series()).isNull().alias("closes"))
    # One row per calendar day, however many symbols there are.
    placed = marked.join(F.broadcast(_calendar(marked)), "transaction_date").where("trading or opens or closes")
    before = F.lag(F.struct("number", "next_day")).over(series())
    jumps = placed.withColumn("before", before).select(
        "symbol", F.col("before.next_day").alias("first_day"), F.col("previous_day").alias("last_day"),
        (F.col("number") - F.col("trading").cast("long") - F.col("before.number")).alias("missing_days"), "newest")
    period = F.coalesce(
        *(F.when(F.col("first_day") > period_start_exclusive(p, F.col("newest")), p) for p in CLOSING_PERIODS), F.lit("max"))
    return jumps.where("missing_days > 0").select("symbol", "first_day", "last_day", "missing_days", period.alias("period"))


def _calendar(marked: DataFrame) -> DataFrame:
    """Every day with a bar: whether it is a trading day, their number so far, and the ones next to it."""
    days = marked.groupBy("transaction_date").agg(
        F.count(F.lit(1)).alias("held"), F.count_if("opens").alias("opened"), F.count_if("closes").alias("closed"))
    forward, backward = Window.orderBy("transaction_date"), Window.orderBy(F.desc("transaction_date"))
    so_far, earlier = (forward.rowsBetween(Window.unboundedPreceding, end) for end in (0, -1))
    spanning = F.sum("opened").over(so_far) - F.coalesce(F.sum("closed").over(earlier), F.lit(0))
    trading = days.select("transaction_date", (10 * F.col("held") >= spanning).alias("trading"))
    trading_day = F.when(F.col("trading"), F.col("transaction_date"))
    return trading.select(
        "transaction_date", "trading",
        F.count(trading_day).over(so_far).alias("number"),
        F.max(trading_day).over(earlier).alias("previous_day"),
        F.min(trading_day).over(backward.rowsBetween(Window.unboundedPreceding, -1)).alias("next_day"),
        F.max("transaction_date").over(backward.rowsBetween(Window.unboundedPreceding, 0)).alias("newest"),
    )
