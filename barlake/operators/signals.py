"""Market signals and rankings derived from the stock analytics."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barlake.functions import month_start
from barlake.operators.analytics import series


def moving_average_crossovers(averages: DataFrame, short: int = 20, long: int = 50) -> DataFrame:
    """Days where the short average crosses the long one: 'golden' up, 'death' down.

    A row signals only past the first ``long`` rows of its symbol, and only
    when both averages are present on it and on the row before.
    """
    s, l = f"moving_avg_{short}", f"moving_avg_{long}"
    seq = averages.select(
        "symbol",
        "transaction_date",
        s,
        l,
        F.row_number().over(series()).alias("pos"),
        F.lag(s).over(series()).alias("prev_short"),
        F.lag(l).over(series()).alias("prev_long"),
    )
    known = (
        (F.col("pos") > long)
        & F.col(s).isNotNull()
        & F.col(l).isNotNull()
        & F.col("prev_short").isNotNull()
        & F.col("prev_long").isNotNull()
    )
    signal = F.when(
        (F.col(s) > F.col(l)) & (F.col("prev_short") <= F.col("prev_long")), F.lit("golden")
    ).when((F.col(s) < F.col(l)) & (F.col("prev_short") >= F.col("prev_long")), F.lit("death"))
    return (
        seq.where(known)
        .withColumn("signal", signal)
        .where(F.col("signal").isNotNull())
        .select("symbol", "transaction_date", "signal")
    )


def volume_spikes(stock: DataFrame, m: float = 3.0, lookback: int = 20) -> DataFrame:
    """Bars whose volume is at least ``m`` times the mean of the previous ``lookback`` bars."""
    prior = series().rowsBetween(-lookback, -1)
    seq = stock.select(
        "symbol",
        "transaction_date",
        "volume",
        F.avg("volume").over(prior).alias("avg_prev_20"),
        F.count(F.lit(1)).over(prior).alias("n_prev"),
    )
    ratio = F.try_divide(F.col("volume"), F.col("avg_prev_20"))
    return (
        seq.where(
            (F.col("n_prev") >= lookback)
            & F.col("volume").isNotNull()
            & F.col("avg_prev_20").isNotNull()
            & (F.col("avg_prev_20") != 0)
        )
        .withColumn("ratio", ratio)
        .where(F.col("ratio") >= m)
        .select("symbol", "transaction_date", "volume", "avg_prev_20", "ratio")
    )


def _top_per_month(df: DataFrame, order, k: int) -> DataFrame:
    """Keep the first ``k`` rows per month.

    Spark plans a row-number filter as a group limit that also runs before
    the shuffle, so each task sends at most ``k`` rows per month to the
    exchange and the final ranking sees only those candidates.
    """
    w = Window.partitionBy("month").orderBy(*order)
    return df.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)


def largest_daily_moves(performance: DataFrame, k: int = 10) -> DataFrame:
    """Per month, the ``k`` bars with the largest absolute open-to-close change."""
    moves = performance.where(F.col("daily_change_pct").isNotNull()).select(
        month_start("transaction_date").alias("month"),
        "symbol",
        "transaction_date",
        "daily_change_pct",
    )
    order = [F.abs(F.col("daily_change_pct")).desc(), F.asc("symbol"), F.asc("transaction_date")]
    ranked = _top_per_month(moves, order, k)
    return ranked.select("month", "rank", "symbol", "transaction_date", "daily_change_pct")


def market_breadth(performance: DataFrame) -> DataFrame:
    """Per trading day: bars that rose, fell, stayed flat or had no change."""
    pct = F.col("daily_change_pct")
    return performance.groupBy("transaction_date").agg(
        F.count_if(pct > 0).alias("advancers"),
        F.count_if(pct < 0).alias("decliners"),
        F.count_if(pct == 0).alias("unchanged"),
        F.count_if(pct.isNull()).alias("unknown"),
    )


def monthly_top_volume(summary: DataFrame, n: int = 10) -> DataFrame:
    """Per month, the ``n`` symbols with the greatest total volume; ties by symbol."""
    rows = summary.where(F.col("total_volume").isNotNull()).select(
        "month", "symbol", "total_volume"
    )
    ranked = _top_per_month(rows, [F.desc("total_volume"), F.asc("symbol")], n)
    return ranked.select("month", "rank", "symbol", "total_volume")


def exchange_monthly_volume(pairs: DataFrame) -> DataFrame:
    """Per listing exchange and month: volume, distinct symbols and bars.

    ``pairs`` are (bar, stock directory line) pairs carrying the line's
    ``listing_exchange``; a null exchange is its own group.
    """
    return pairs.groupBy(
        "listing_exchange", month_start("transaction_date").alias("month")
    ).agg(
        F.sum("volume").cast("bigint").alias("total_volume"),
        F.countDistinct("symbol").alias("symbols"),
        F.count(F.lit(1)).alias("bars"),
    )


def split_candidates(stock: DataFrame, threshold: float = 0.25) -> DataFrame:
    """Days where a symbol's close-to-adjusted-close factor jumps between rows.

    Adjusted closes divide earlier prices by every later split, so the factor
    ``close / adj_close`` steps down on the day a split takes effect.  Rows
    whose factor differs from the previous row's by more than ``threshold``
    (relative) are reported with both factors.
    """
    factor = F.try_divide(F.col("close"), F.col("adj_close"))
    seq = stock.select("symbol", "transaction_date", factor.alias("factor")).withColumn(
        "previous_factor", F.lag("factor").over(series())
    )
    change = F.try_divide(F.col("factor"), F.col("previous_factor"))
    return (
        seq.where(
            F.col("factor").isNotNull()
            & F.col("previous_factor").isNotNull()
            & (F.col("previous_factor") != 0)
            & (F.abs(change - 1) > threshold)
        )
        .withColumn("factor_change", change)
        .select("symbol", "transaction_date", "factor", "previous_factor", "factor_change")
    )
