"""Golden cases: small hand-made inputs with values worked out by hand."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barlake import schemas
from barlake.functions import symbol_from_path
from barlake.operators import analytics, bars as bar_ops, directory as dir_ops, facts, quality
from barlake.operators.relational import filter_equals, union_all
from barlake.sources.files import read_symbol_directory

# A made-up symbol directory in the exchange's pipe-delimited layout, with a
# test listing, a preferred share, the ticker NA, a blank ETF flag and the
# trailer line.
DIRECTORY_FILE = """Nasdaq Traded|Symbol|Security Name|Listing Exchange|Market Category|ETF|Round Lot Size|Test Issue|Financial Status|CQS Symbol|NASDAQ Symbol|NextShares
Y|AAA|Alder Works, Inc.|Q|Q|N|100|N|N||AAA|N
Y|EEE|Elm Index Fund|P| |Y|100|N||EEE|EEE|N
Y|TTT|Test Listing|Q|G|N|100|Y|N||TTT|N
Y|BBB.B|Birch Class B|N| |N|100|N||BBB.B|BBB.B|N
Y|PPP$A|Pine Preferred A|N| |N|100|N||PPPpA|PPP-A|N
Y|NA|Nettle Analytics|Q|S|N|100|N|N||NA|N
Y|UUU|Unflagged Issue|Q|S||100|N|N||UUU|N
File Creation Time: 0101202400:00|||||
"""


@pytest.fixture()
def directory_lines(spark, scratch_dir):
    path = os.path.join(scratch_dir, "nasdaqtraded.txt")
    with open(path, "w") as f:
        f.write(DIRECTORY_FILE)
    return read_symbol_directory(spark, path)


def test_directory_file_reads_every_line_in_order(directory_lines):
    rows = directory_lines.orderBy("line_no").collect()
    assert [r.line_no for r in rows] == list(range(1, 9))
    assert [r.symbol for r in rows][:7] == ["AAA", "EEE", "TTT", "BBB.B", "PPP$A", "NA", "UUU"]
    assert rows[5].symbol == "NA" and rows[5].nasdaq_symbol == "NA"
    assert rows[7].nasdaq_traded.startswith("File Creation Time")
    assert rows[7].symbol is None
    assert rows[0].round_lot_size == 100.0
    assert directory_lines.schema["round_lot_size"].dataType == T.DoubleType()


def test_test_issues_and_trailer_are_dropped(directory_lines):
    cleaned = dir_ops.drop_test_issues(directory_lines)
    assert sorted(r.symbol for r in cleaned.collect()) == sorted(["AAA", "EEE", "BBB.B", "PPP$A", "NA", "UUU"])
    counts = dir_ops.count_symbols(cleaned).first()
    assert (counts.line_count, counts.symbol_count) == (6, 6)


def test_security_classes(directory_lines):
    cleaned = dir_ops.drop_test_issues(directory_lines)
    got = {r.symbol: r.security_class for r in dir_ops.classify_securities(cleaned).collect()}
    assert got == {"AAA": "stock", "BBB.B": "stock", "PPP$A": "stock", "NA": "stock",
                   "EEE": "etf", "UUU": "neither"}


def test_slice_follows_file_order(directory_lines):
    universe = dir_ops.symbol_universe(dir_ops.drop_test_issues(directory_lines))
    got = dir_ops.slice_symbols(universe, offset=1, limit=2).orderBy("position").collect()
    assert [(r.symbol, r.position) for r in got] == [("EEE", 2), ("BBB.B", 3)]
    everything = dir_ops.slice_symbols(universe, offset=0, limit=0).count()
    assert everything == 6


def test_request_spelling_only_matches_on_request_key(spark, directory_lines):
    cleaned = dir_ops.drop_test_issues(directory_lines)
    bar = spark.createDataFrame(
        [(dt.date(2024, 1, 2), 1.0, 1.0, 1.0, 1.0, 1.0, 5, "PPP-A")], schemas.BARS
    )
    assert facts.stock_bars(bar, cleaned).count() == 0
    assert facts.stock_bars(bar, cleaned, key="nasdaq_symbol").count() == 1


# Bars of one made-up symbol exercising the guards: zero and null opens, a
# null close, zero and null volumes, and a long calendar gap.
EDGE_BARS = [
    ("2024-01-29", 10, 12, 9, 11, 100),
    ("2024-01-30", 0, 12, 10, 12, 150),
    ("2024-01-31", None, 14, None, 13, 0),
    ("2024-02-01", 16, 17, 15, None, 200),
    ("2024-02-02", 800, 801, 798, 799, 700),
    ("2024-02-05", 3, 5, 1, 4, 350),
    ("2024-02-06", 4, 5, 2, 4, None),
]


@pytest.fixture()
def edge_stock(spark):
    rows = [
        (dt.date.fromisoformat(d), *(None if v is None else float(v) for v in (o, h, l, c, c)), v2, "AAA")
        for d, o, h, l, c, v2 in EDGE_BARS
    ]
    return spark.createDataFrame(rows, schemas.BARS)


def _num(x):
    return None if x is None else float(x)


def test_daily_performance_guards_and_truncation(edge_stock):
    truncated = analytics.daily_performance(edge_stock, "truncated").orderBy("transaction_date").collect()
    exact = analytics.daily_performance(edge_stock, "exact").orderBy("transaction_date").collect()
    assert [_num(r.daily_change_pct) for r in truncated] == [10.0, None, None, None, -0.13, 33.33, 0.0]
    assert [r.daily_spread for r in truncated] == [3, 2, None, 2, 3, 4, 3]
    assert [_num(r.volume_change_pct) for r in truncated] == [None, 0.0, -100.0, None, 200.0, 0.0, None]
    assert [_num(r.volume_change_pct) for r in exact] == [None, 50.0, -100.0, None, 250.0, -50.0, None]


def test_moving_average_takes_null_slots(edge_stock):
    got = analytics.moving_averages(edge_stock).orderBy("transaction_date").collect()
    assert [round(r.moving_avg_20, 6) for r in got] == [11, 11.5, 12, 12, 208.75, 167.8, 140.5]


def test_monthly_summary(edge_stock):
    got = {r.month: r for r in analytics.monthly_summary(edge_stock).collect()}
    jan, feb = got[dt.date(2024, 1, 1)], got[dt.date(2024, 2, 1)]
    assert (jan.avg_close_price, jan.total_volume, jan.avg_daily_movement) == (12, 250, 2.5)
    assert (feb.avg_close_price, feb.total_volume, feb.avg_daily_movement) == (269, 1250, 3)


def test_frame_boundaries(spark):
    rows = [(dt.date(2020, 1, 1) + dt.timedelta(days=i), 1.0, 1.0, 1.0, float(i + 1), 1.0, 1, "S") for i in range(60)]
    got = analytics.moving_averages(spark.createDataFrame(rows, schemas.BARS)).orderBy("transaction_date").collect()
    check = {1: (1, 1), 20: (10.5, 10.5), 21: (11.5, 11), 50: (40.5, 25.5), 51: (41.5, 26.5), 60: (50.5, 35.5)}
    for row_no, (ma20, ma50) in check.items():
        r = got[row_no - 1]
        assert (r.moving_avg_20, r.moving_avg_50) == (ma20, ma50)


def test_rounding_keeps_fifteen_digits(spark):
    df = spark.createDataFrame([(1.0049999999999997,), (1.005,), (-2.675,), (float("nan"),)], ["x"])
    from barlake.functions import round_numeric

    got = [r[0] for r in df.select(round_numeric("x")).collect()]
    assert [None if v is None else float(v) for v in got] == [1.01, 1.01, -2.68, None]


def test_symbol_from_file_name_rules(spark):
    df = spark.createDataFrame([("hist/AAA.csv",), ("hist/BBB.B.csv",)], ["p"])
    got = df.select(symbol_from_path("p", "first_dot"), symbol_from_path("p", "strip_extension")).collect()
    assert [tuple(r) for r in got] == [("AAA", "AAA"), ("BBB", "BBB.B")]


def test_starter_models_quality(spark):
    ids = T.StructType([T.StructField("id", T.IntegerType(), True)])
    first = union_all(spark.createDataFrame([(1,)], ids), spark.createDataFrame([(None,)], ids))
    second = filter_equals(first, "id", 1)
    assert quality.check_unique(first, "id").count() == 0
    assert quality.check_not_null(first, "id").count() == 1
    assert quality.check_unique(second, "id").count() == 0
    assert quality.check_not_null(second, "id").count() == 0


# Staged lines of made-up downloads: a re-delivery that revises a close, an
# exact repeated line, a stray header line, an older-layout object and a
# line with a blank symbol and no usable object name.
STAGED = [
    ("symbol_hist/AAA", "2024-01-02", 1.0, 2.0, 0.5, 1.5, 1.4, 10.0, "AAA", 1, "2024-01-03 00:00:00"),
    ("symbol_hist/AAA", "2024-01-02", 1.0, 2.0, 0.5, 1.6, 1.5, 10.0, "AAA", 2, "2024-02-01 00:00:00"),
    ("symbol_hist/AAA", "2024-01-02", 1.0, 2.0, 0.5, 1.6, 1.5, 10.0, "AAA", 2, "2024-02-01 00:00:00"),
    ("symbol_hist/AAA", "Date", None, None, None, None, None, None, "AAA", 2, "2024-02-01 00:00:00"),
    ("hist/BBB.B.csv", " 2024-01-03 00:00:00-05:00 ", 3.0, 4.0, 2.0, 3.5, 3.5, 20.0, None, None, "2020-01-01 00:00:00"),
    ("symbol_hist/", "2024-01-04", 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, "  ", 3, "2024-02-01 00:00:00"),
    ("symbol_hist/AAA", "2024-02-30", 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, "AAA", 3, "2024-02-01 00:00:00"),
]


@pytest.fixture()
def staged(spark):
    rows = [r[:-1] + (dt.datetime.fromisoformat(r[-1]),) for r in STAGED]
    return spark.createDataFrame(rows, schemas.PRICE_BARS)


def test_load_keeps_newest_delivery_and_quarantines_the_rest(staged):
    bars = {(r.symbol, r.transaction_date): r for r in bar_ops.load_bars(staged).collect()}
    assert set(bars) == {("AAA", dt.date(2024, 1, 2)), ("BBB", dt.date(2024, 1, 3))}
    assert bars[("AAA", dt.date(2024, 1, 2))].close == 1.6
    assert bars[("BBB", dt.date(2024, 1, 3))].volume == 20
    reasons = sorted(r.reason for r in bar_ops.rejected_lines(staged).collect())
    assert reasons == ["bad_date", "bad_date", "no_symbol"]
    assert bar_ops.accepted_lines(staged).count() + len(reasons) == staged.count()


def test_load_ignores_input_order(staged):
    a = sorted(map(tuple, bar_ops.load_bars(staged).collect()))
    b = sorted(map(tuple, bar_ops.load_bars(staged.repartition(3).orderBy(F.rand(7))).collect()))
    assert a == b


def test_merge_is_idempotent(staged):
    once = bar_ops.newest_delivery(bar_ops.accepted_lines(staged).drop("source_file"))
    twice = bar_ops.merge_bars(once, staged)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))


def test_trailing_periods(spark):
    days = [dt.date(2024, 2, 27) + dt.timedelta(days=i) for i in range(40)]
    rows = [(d, 1.0, 1.0, 1.0, 1.0, 1.0, 1, "S") for d in days] + [
        (dt.date(2023, 12, 31), 1.0, 1.0, 1.0, 1.0, 1.0, 1, "S"),
        (dt.date(2024, 1, 1), 1.0, 1.0, 1.0, 1.0, 1.0, 1, "S"),
    ]
    bars = spark.createDataFrame(rows, schemas.BARS)

    def span(period, as_of):
        got = [r.transaction_date for r in bar_ops.filter_period(bars, period, as_of).collect()]
        return min(got), max(got), len(got)

    assert span("1d", dt.date(2024, 3, 31)) == (dt.date(2024, 3, 31), dt.date(2024, 3, 31), 1)
    assert span("5d", dt.date(2024, 3, 31))[0] == dt.date(2024, 3, 27)
    # 31 March minus one month clamps to 29 February; the bound is exclusive.
    assert span("1mo", dt.date(2024, 3, 31))[0] == dt.date(2024, 3, 1)
    assert span("ytd", dt.date(2024, 3, 31))[0] == dt.date(2024, 1, 1)
    assert span("max", dt.date(2024, 3, 31))[0] == dt.date(2023, 12, 31)
    with pytest.raises(ValueError):
        bar_ops.filter_period(bars, "7w", dt.date(2024, 3, 31))


def test_unreadable_volumes_load_as_null(spark):
    # Made-up staged lines whose volumes no whole-number column can hold.
    rows = [
        ("symbol_hist/AAA", "2024-01-02", 1.0, 1.0, 1.0, 1.0, 1.0, float("nan"), "AAA", 1, dt.datetime(2024, 1, 3)),
        ("symbol_hist/AAA", "2024-01-03", 1.0, 1.0, 1.0, 1.0, 1.0, 1e30, "AAA", 1, dt.datetime(2024, 1, 3)),
    ]
    staged = spark.createDataFrame(rows, schemas.PRICE_BARS)
    assert [r.volume for r in bar_ops.load_bars(staged).collect()] == [None, None]
    rules = sorted(r.rule for r in quality.bar_contract_violations(staged).collect())
    assert rules == ["volume"]


def test_fetch_log_consistency_finds_each_kind(spark):
    from barlake.operators.ingest import fetch_log_consistency

    # A made-up attempt log and staged lines that disagree in every way.
    t = dt.datetime(2024, 1, 1)
    runs = spark.createDataFrame(
        [(1, "AAA", "max", t, "ok", None), (2, "BBB", "max", t, "ok", None),
         (3, "CCC", "max", t, "error", "made-up failure")],
        schemas.FETCH_RUNS,
    )
    line = ("symbol_hist/{0}", "2024-01-02", 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, "{0}")
    staged = spark.createDataFrame(
        [tuple(v.format(s) if isinstance(v, str) else v for v in line) + (i, t) for s, i in
         [("AAA", 1), ("CCC", 3), ("CCC", 3), ("DDD", 4)]],
        schemas.PRICE_BARS,
    )
    got = sorted(tuple(r) for r in fetch_log_consistency(runs, staged).collect())
    assert got == [(2, "BBB", "ok_without_lines", 0), (3, "CCC", "lines_from_failed_attempt", 2),
                   (4, "DDD", "lines_without_attempt", 1)]


def test_positions_follow_order_across_many_partitions(spark):
    from barlake.operators.directory import ordered_positions

    # Made-up line numbers with gaps, scattered over many partitions.
    keys = [i * 7 + (i % 3) for i in range(2000)]
    df = spark.createDataFrame([(k,) for k in keys], "line_no long").repartition(13).orderBy(F.rand(3))
    got = {r.line_no: r.position for r in ordered_positions(df, "line_no", partitions=11).collect()}
    assert got == {k: i + 1 for i, k in enumerate(sorted(keys))}
