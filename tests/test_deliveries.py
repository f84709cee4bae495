"""Versions of bars and series built across deliveries, on cases worked out by hand."""

import datetime as dt
import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from barlake import schemas
from barlake.operators import analytics, bars as bar_ops, versions
from barlake.plans import lake_queries as lq
from barlake.sources.tables import read_price_bars
from tests.frames import spark_rows


def day(n: int) -> dt.date:
    return dt.date(2024, 1, n)


def at(n: int) -> dt.datetime:
    return dt.datetime(2024, 2, n)


def staged(spark, *rows):
    """Made-up staged lines from (symbol, day, delivery day, adjusted close) with fixed other values."""
    return spark.createDataFrame(
        [(f"symbol_hist/{s}", str(day(d)), 1.0, 2.0, 0.5, 1.5, a, 10.0, s, 1, at(t)) for s, d, t, a in rows], schemas.PRICE_BARS)


def test_a_value_that_returns_starts_a_new_version(spark):
    nan = float("nan")
    lines = staged(spark, ("A", 2, 1, 1.0), ("A", 2, 2, 1.0), ("A", 2, 3, 2.0), ("A", 2, 4, 1.0), ("A", 2, 4, 0.5),
                   ("A", 3, 2, None), ("A", 3, 3, None), ("A", 3, 4, nan), ("A", 3, 5, nan))
    found = versions.bar_versions(bar_ops.accepted_lines(lines))
    got = [(r.transaction_date, str(r.adj_close), r.valid_from, r.valid_to) for r in found.orderBy("transaction_date", "valid_from").collect()]
    assert got == [
        (day(2), "1.0", at(1), at(3)), (day(2), "2.0", at(3), at(4)), (day(2), "1.0", at(4), None),
        (day(3), "None", at(2), at(4)), (day(3), "nan", at(4), None),
    ]


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_versions_rebuild_the_table_of_any_moment(spark, request, tables):
    root = request.getfixturevalue(tables)
    found = lq.bar_version_history(spark, root).persist()
    assert spark_rows(found.where("valid_to IS NULL").select(schemas.BAR_COLUMNS)) == spark_rows(lq.load_bars(spark, root))
    lines = read_price_bars(spark, root)
    for moment in ["2019-06-01", "2022-03-15 12:00:00", "2025-01-01"]:
        then = bar_ops.load_bars(lines.where(F.col("fetched_at") <= F.lit(moment).cast("timestamp")))
        assert spark_rows(versions.bars_as_of(found, moment)) == spark_rows(then)
    found.unpersist()


def test_weeks_cross_the_year_and_skip_missing_values(spark):
    nan = float("nan")
    rows = [("2024-12-30", None, 5.0, 3.0, 4.0, 1), ("2025-01-02", 7.0, nan, 2.0, 6.0, None), ("2025-01-05", 8.0, 6.0, None, nan, 4),
            ("2025-01-06", nan, None, nan, None, None)]
    bars = spark.createDataFrame([(dt.date.fromisoformat(d), o, h, lo, c, 0.0, v, "A") for d, o, h, lo, c, v in rows], schemas.BARS)
    got = sorted(tuple(r) for r in analytics.weekly_bars(bars).collect())
    assert got == [("A", dt.date(2024, 12, 30), 7.0, 6.0, 2.0, 6.0, 5, 3), ("A", dt.date(2025, 1, 6), None, None, None, None, None, 1)]
