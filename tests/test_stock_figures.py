"""Gaps, failure causes, factsheets, momentum and volume forecasts, on cases worked out by hand."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F
from barlake.operators import forecast, gaps, growth
from barlake.plans import lake_queries as lq

BARS = "symbol string, transaction_date date"


def test_gaps_count_trading_days_only(spark):
    def days(*numbers):
        return [dt.date(2024, 1, n) for n in numbers]

    # Twenty symbols trade from the 2nd to the 5th and on the 8th; one has a bar on Saturday the 6th.
    rows = [(f"S{i}", d) for i in range(20) for d in days(2, 3, 4, 5, 8)]
    rows += [("S0", d) for d in days(6)] + [("late", d) for d in days(3, 8)] + [("odd", d) for d in days(2, 6, 8)]
    found = gaps.history_gaps(spark.createDataFrame(rows, BARS)).orderBy("symbol").collect()
    assert [tuple(r) for r in found] == [
        ("late", *days(4, 5), 2, "5d"), ("odd", *days(3, 5), 3, "1mo")]


def listed(spark, *symbols):
    return spark.createDataFrame([(s, "N") for s in symbols], "symbol string, etf string")


def test_factsheets_of_two_stocks(spark):
    closes = {"A": [1.0, 2.0, 1.0, 3.0], "B": [4.0, 4.0, 4.0, 4.0], "fund": [1.0, 9.0, 1.0, 9.0]}
    rebased = spark.createDataFrame([(s, dt.date(2024, 1, 1 + i), c) for s, v in closes.items() for i, c in enumerate(v)],
                                    f"{BARS}, adjusted_close double")
    found = {r.symbol: r for r in growth.stock_factsheets(rebased, listed(spark, "A", "A", "B"), m=3).collect()}
    assert set(found) == {"A", "B"}
    # The market moves by half of what A does.
    assert (found["A"].total_growth, found["A"].worst_fall, found["A"].growth_days) == (3.0, 0.5, 3)
    assert found["A"].beta == pytest.approx(2) and found["B"].beta == pytest.approx(0) and found["B"].worst_fall == 1
    assert growth.stock_factsheets(rebased, listed(spark, "A"), m=4).first().beta is None


def test_momentum_groups_by_the_year_before(spark):
    # From January to the January after; the slow stock grows by half in the month that is measured.
    rows = [(s, dt.date(2023 + i // 12, 1 + i % 12, 5), c)
            for s, monthly, last in (("slow", 1.0, 1.5), ("fast", 1.1, 1.2)) for i in range(13)
            for c in [monthly ** min(i, 11) * (last if i == 12 else 1)]]
    rows += [("fast", dt.date(2024, 1, 4), 99.0), ("new", dt.date(2023, 12, 1), 1.0), ("new", dt.date(2024, 1, 1), 5.0)]
    rebased = spark.createDataFrame(rows, f"{BARS}, adjusted_close double")
    found = growth.backtest_momentum(rebased, listed(spark, "slow", "fast", "new"), g=2).orderBy("group").collect()
    assert [(r.month, r.group, r.stocks, round(r.mean_growth, 9), round(r.level, 9)) for r in found] == [
        (dt.date(2024, 1, 1), 1, 1, 1.5, 1.5), (dt.date(2024, 1, 1), 2, 1, 1.2, 1.2)]


def test_forecasts_beat_plain_ones_and_use_earlier_rows_only(spark, sf001):
    cutoff, later = dt.date(2020, 1, 1), dt.date(2021, 6, 1)
    stock = lq.stock(spark, sf001).select("symbol", "transaction_date", "volume").distinct().cache()
    found = {(r.symbol, r.transaction_date): r for r in forecast.forecast_volume(stock, cutoff).collect()}
    series: dict = {}
    for r in stock.where("volume > 0").orderBy("symbol", "transaction_date").collect():
        series.setdefault(r.symbol, []).append((r.transaction_date, r.volume))
    errors, expected = [], set()
    for symbol, rows in series.items():
        for i, (day, volume) in enumerate(rows):
            if day >= cutoff and i >= 20:
                expected.add((symbol, day))
                plain = rows[i - 1][1], sum(v for _, v in rows[i - 20: i]) / 20
                errors.append([abs(math.log(f / volume)) for f in (found[symbol, day].forecast, *plain)])
    assert set(found) == expected and expected
    own, previous, mean = (sum(e) / len(errors) for e in zip(*errors))
    assert own < min(previous, mean)
    changed = stock.withColumn("volume", F.when(F.col("transaction_date") >= F.lit(later), F.col("volume") * 7 + 1).otherwise(F.col("volume")))
    again = forecast.forecast_volume(changed.union(changed), cutoff).where(F.col("transaction_date") <= F.lit(later)).collect()
    for r in again:
        if (r.symbol, r.transaction_date) in found:
            assert r.forecast == pytest.approx(found[r.symbol, r.transaction_date].forecast, rel=1e-6)


def test_forecasts_without_a_past_are_means(spark):
    rows = [("A", dt.date(2024, 1, 1) + dt.timedelta(i), 8) for i in range(21)]
    found = forecast.forecast_volume(spark.createDataFrame(rows, f"{BARS}, volume long")).collect()
    assert [(r.transaction_date, round(r.forecast, 6)) for r in found] == [(dt.date(2024, 1, 21), 8.0)]
