"""Approximate aggregates with stated error bounds.

Both run as mergeable sketches (HyperLogLog++ and Greenwald-Khanna), so the
partial aggregates are combined map-side and a hot symbol or month never
needs its rows gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake.functions import month_start

# Relative standard deviation of the distinct-count sketch; 1% keeps the
# estimate well inside a 5% relative error.
DISTINCT_RSD = 0.01
# Accuracy of the quantile sketch: rank error at most n / accuracy,
# far inside 1% of n.
QUANTILE_ACCURACY = 10_000


def approx_distinct_symbols_per_month(stock: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per month, an estimate of the distinct symbols with a bar."""
    return stock.groupBy(month_start("transaction_date").alias("month")).agg(
        F.approx_count_distinct("symbol", rsd).cast("bigint").alias("approx_symbols")
    )


def approx_change_quantiles(
    performance: DataFrame,
    quantiles=(0.05, 0.5, 0.95),
    accuracy: int = QUANTILE_ACCURACY,
) -> DataFrame:
    """Per symbol, approximate quantiles of the daily open-to-close change."""
    values = performance.where(F.col("daily_change_pct").isNotNull()).select(
        "symbol", F.col("daily_change_pct").cast("double").alias("pct")
    )
    q = values.groupBy("symbol").agg(
        F.percentile_approx("pct", list(quantiles), accuracy).alias("q")
    )
    names = [f"p{int(round(x * 100)):02d}" for x in quantiles]
    return q.select("symbol", *[F.col("q")[i].alias(n) for i, n in enumerate(names)])
