"""Long-run figures of stocks, from adjusted closes on one basis per symbol."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barlake.functions import month_start
from barlake.operators.adjusted import stock_growth
from barlake.operators.analytics import series
from barlake.operators.facts import directory_keys

# A market that varies by less than this standard deviation gives no slope.
_LEAST_DEVIATION = 1e-9


def stock_factsheets(rebased: DataFrame, directory: DataFrame, m: int = 250) -> DataFrame:
    """One row of key figures for each listed stock.

    ``total_growth`` is the last adjusted close over the first, ``worst_fall``
    the least share of an earlier high that was left, and ``beta`` the slope of
    the stock's daily growth against the mean growth of all stocks, null with
    fewer than ``m`` days of growth or a market that didn't vary.
    """
    stocks = rebased.join(directory_keys(directory, "stock"), "symbol", "left_semi")
    high = F.max("adjusted_close").over(series().rowsBetween(Window.unboundedPreceding, 0))
    day, close = F.col("transaction_date"), F.col("adjusted_close")
    whole = stocks.withColumn("left", close / high).groupBy("symbol").agg(
        F.min(day).alias("first_date"), F.max(day).alias("last_date"),
        (F.max_by(close, day) / F.min_by(close, day)).alias("total_growth"), F.min("left").alias("worst_fall"))
    growth = stock_growth(rebased, directory)
    # One row per trading day, however many stocks there are.
    market = growth.groupBy("transaction_date").agg(F.avg("growth").alias("mean_growth"))
    moves = growth.join(F.broadcast(market), "transaction_date").groupBy("symbol").agg(
        F.count("growth").alias("days"), F.stddev_pop("mean_growth").alias("deviation"),
        F.regr_slope("growth", "mean_growth").alias("slope"))
    usable = (F.col("days") >= m) & (F.col("deviation") >= _LEAST_DEVIATION)
    return whole.join(moves, "symbol", "left").select(
        "symbol", "first_date", "last_date", "total_growth", "worst_fall",
        F.coalesce("days", F.lit(0)).alias("growth_days"), F.when(usable, F.col("slope")).alias("beta"))


def backtest_momentum(rebased: DataFrame, directory: DataFrame, g: int = 5) -> DataFrame:
    """What stocks earned in each month, in ``g`` groups by their growth over the year before.

    A stock's value in a month is its adjusted close on its last day there.  It
    takes part in a month if it has values for that month, the one before and
    the one twelve months before.  The growth between the latter two, which
    skips the month that is measured, decides its group: 1 grew least.  Returns
    ``month``, ``group``, ``stocks``, ``mean_growth`` and ``level``, the running
    product of the group's growth.

    The windows hold one row per month of a stock, then one per stock of a month.
    """
    stocks = rebased.join(directory_keys(directory, "stock"), "symbol", "left_semi")
    values = stocks.groupBy("symbol", month_start("transaction_date").alias("month")).agg(
        F.max_by("adjusted_close", "transaction_date").alias("value"))
    numbered = values.withColumn("number", F.year("month") * 12 + F.month("month"))
    months = Window.partitionBy("symbol").orderBy("number")

    def value_before(n: int):
        return F.first("value").over(months.rangeBetween(-n, -n))

    held = numbered.select("symbol", "month", "value", value_before(1).alias("last"), value_before(12).alias("year_ago")).dropna()
    ranked = held.select("symbol", "month", (F.col("value") / F.col("last")).alias("growth"),
                         F.round(F.col("last") / F.col("year_ago"), 9).alias("momentum"))
    month = Window.partitionBy("month")
    place = F.row_number().over(month.orderBy("momentum", "symbol")) - 1
    grouped = ranked.withColumn("group", (1 + F.floor(g * place / F.count(F.lit(1)).over(month))).cast("int"))
    earned = grouped.groupBy("month", "group").agg(F.count(F.lit(1)).alias("stocks"), F.avg("growth").alias("mean_growth"))
    so_far = Window.partitionBy("group").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return earned.select("month", "group", "stocks", "mean_growth", F.product("mean_growth").over(so_far).alias("level"))
