"""Laws the queries keep on the test tables, and error bounds of the estimates."""

import math

import pytest
from pyspark.sql import functions as F

from barlake.plans import lake_queries as lq
from barlake.sources.tables import read_price_bars


@pytest.fixture(params=["sf001", "odd"])
def root(request):
    return request.getfixturevalue(request.param)


def test_stock_and_etf_share_no_symbol(spark, root):
    stock = lq.stock_data(spark, root).select("symbol").distinct()
    etf = lq.etf_data(spark, root).select("symbol").distinct()
    assert stock.intersect(etf).count() == 0


def test_monthly_volumes_add_up(spark, root):
    monthly = lq.monthly_summary(spark, root).groupBy("symbol").agg(F.sum("total_volume").alias("m"))
    total = lq.stock_data(spark, root).groupBy("symbol").agg(F.sum("volume").alias("t"))
    diff = monthly.join(total, "symbol", "full").where(~F.col("m").eqNullSafe(F.col("t")))
    assert diff.count() == 0


def test_accepted_plus_rejected_is_the_input(spark, root):
    staged = read_price_bars(spark, root).count()
    accepted = lq.accepted(spark, root).count()
    rejected = lq.quarantine_bad_bars(spark, root).count()
    assert accepted + rejected == staged


def test_pending_is_empty_once_stored(spark, root):
    from barlake.operators import ingest

    universe = lq.symbol_universe(spark, root)
    stored = universe.select("symbol").where(F.col("symbol").isNotNull())
    assert ingest.pending_symbols(universe, stored).count() == 0


def test_distinct_estimate_within_five_percent(spark, root):
    exact = lq.stock(spark, root).groupBy(F.trunc("transaction_date", "month").alias("month")).agg(
        F.countDistinct("symbol").alias("exact"))
    est = lq.approx_distinct_symbols_per_month(spark, root)
    rows = exact.join(est, "month", "full").collect()
    assert rows and all(r.exact is not None and r.approx_symbols is not None for r in rows)
    assert all(abs(r.approx_symbols - r.exact) <= 0.05 * r.exact for r in rows)


def test_quantiles_within_rank_error(spark, root):
    perf = lq.daily_stock_performance(spark, root).where(F.col("daily_change_pct").isNotNull())
    values = {}
    for r in perf.select("symbol", F.col("daily_change_pct").cast("double").alias("v")).collect():
        values.setdefault(r.symbol, []).append(r.v)
    est = {r.symbol: r for r in lq.approx_change_quantiles(spark, root).collect()}
    assert set(est) == set(values)
    for symbol, vs in values.items():
        vs.sort()
        n = len(vs)
        tol = max(1, 0.01 * n)
        row = est[symbol]
        assert row.p05 <= row.p50 <= row.p95
        for q, got in [(0.05, row.p05), (0.5, row.p50), (0.95, row.p95)]:
            exact_rank = max(1, math.ceil(q * n))
            ranks = [i + 1 for i, v in enumerate(vs) if v == got]
            assert ranks, (symbol, q, got)
            assert min(abs(r - exact_rank) for r in ranks) <= tol, (symbol, q)


def test_rolling_volatility_matches_brute_force(spark, root):
    import statistics

    got = {}
    for r in lq.rolling_volatility(spark, root).collect():
        got.setdefault((r.symbol, r.transaction_date), []).append(r.volatility_20)
    series = {}
    for r in lq.adjusted_returns(spark, root).collect():
        value = None if r.return_pct is None else float(r.return_pct)
        series.setdefault(r.symbol, []).append((r.transaction_date, value))
    checked = 0
    for symbol, rows in series.items():
        # Rows sharing a day are identical copies, so any order among them works.
        rows.sort(key=lambda x: x[0])
        for i, (day, _) in enumerate(rows):
            window = [v for _, v in rows[max(0, i - 19): i + 1] if v is not None]
            want = statistics.stdev(window) if len(window) >= 2 else None
            have = got[(symbol, day)]
            if want is None:
                assert None in have, (symbol, day)
            else:
                assert any(h is not None and h == pytest.approx(want, rel=1e-9, abs=1e-12) for h in have), (symbol, day)
            checked += 1
    assert checked > 0
