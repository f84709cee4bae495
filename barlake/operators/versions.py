"""Every version of each daily bar, with the time it was valid.

Downloads revise bars: an adjusted close changes with each distribution, a
close now and then.  Keeping the versions lets the bars table be rebuilt as it
stood at any past moment (:func:`bars_as_of`), for example to repeat a
backtest on what was known at the time.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barlake.operators.bars import DELIVERY_RANK, PRICE_COLUMNS
from barlake.schemas import BAR_COLUMNS

VALUE_COLUMNS = [*PRICE_COLUMNS, "volume"]
VERSION_COLUMNS = ["symbol", "transaction_date", *VALUE_COLUMNS, "valid_from", "valid_to"]


def bar_versions(accepted: DataFrame) -> DataFrame:
    """One row per version of each (symbol, day), from accepted staged lines.

    A delivery starts a version when any price or the volume differs from the
    delivery before it (null equals null, NaN equals NaN), so a value that
    returns after a change starts a new one.  ``valid_from`` is that delivery's
    ``fetched_at``; ``valid_to`` is the next version's, null for the last.
    Among lines of one day with the same ``fetched_at`` only the one that the
    merge prefers counts.

    Re-deliveries are combined before the shuffle, and windows run per symbol
    and day, so a symbol that is refreshed very often still spreads over tasks.
    """
    ranked = F.max(F.struct(*[c for c in DELIVERY_RANK if c != "fetched_at"])).alias("best")
    delivered = accepted.groupBy("symbol", "transaction_date", "fetched_at").agg(ranked)
    in_time = Window.partitionBy("symbol", "transaction_date").orderBy("fetched_at")
    values = F.struct(*[F.col(f"best.{c}").alias(c) for c in VALUE_COLUMNS])
    compared = delivered.select("symbol", "transaction_date", "fetched_at", values.alias("now")).withColumn(
        "before", F.lag("now").over(in_time))
    same = reduce(and_, (F.col(f"now.{c}").eqNullSafe(F.col(f"before.{c}")) for c in VALUE_COLUMNS))
    return (
        compared.where(F.col("before").isNull() | ~same)
        .withColumn("valid_to", F.lead("fetched_at").over(in_time))
        .select("symbol", "transaction_date", "now.*", F.col("fetched_at").alias("valid_from"), "valid_to")
    )


def bars_as_of(versions: DataFrame, moment: dt.datetime | str) -> DataFrame:
    """The merged bars table as it stood at ``moment``."""
    at = F.lit(moment).cast("timestamp")
    return versions.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at))).select(BAR_COLUMNS)
