"""Numbering of long directories, mirror downloads and provider frames."""

import datetime as dt

import pandas as pd
from pyspark.sql import functions as F

from barlake import schemas
from barlake.functions import round_numeric
from barlake.operators.bars import load_bars
from barlake.operators.directory import slice_symbols
from barlake.operators.ingest import fetch_history
from barlake.plans.jobs import TableProvider, update_price_history
from barlake.schemas import DIRECTORY_FILE_HEADERS
from barlake.sources.files import read_symbol_directory


def test_long_directory_keeps_its_line_numbers(spark, scratch_dir):
    path = f"{scratch_dir}/directory.txt"
    with open(path, "w") as out:
        out.write("|".join(DIRECTORY_FILE_HEADERS) + "\n")
        for i in range(1, 30_001):
            out.write("|".join(["Y", f"S{i}", "name", "Q", "Q", "N", "100", "N", "", "", f"S{i}", "N"]
                               [: len(DIRECTORY_FILE_HEADERS)]) + "\n")
    lines = read_symbol_directory(spark, path)
    assert lines.where(F.concat(F.lit("S"), "line_no") != F.col("symbol")).count() == 0
    universe = lines.select("line_no", "symbol")
    found = [r.line_no for k in range(10) for r in slice_symbols(universe, 3000 * k, 3000).collect()]
    assert sorted(found) == list(range(1, 30_001))


def test_mirror_serves_each_day_once_as_last_delivered(spark, odd):
    history = spark.read.parquet(f"{odd}/price_bars.parquet")
    bars = load_bars(history)
    symbols = bars.select("symbol").distinct()
    served = TableProvider(history).fetch(symbols).select("symbol", "Date", "Close", "Adj Close")
    wanted = bars.select("symbol", F.col("transaction_date").cast("string"), "close", "adj_close")
    assert served.exceptAll(wanted).count() == wanted.exceptAll(served).count() == 0
    month = TableProvider(history).fetch(symbols, "1mo").where("status = 'ok'")
    newest = bars.agg(F.max("transaction_date")).first()[0]
    assert month.where(F.col("Date").cast("date") <= F.add_months(F.lit(newest), -1)).count() == 0
    assert 0 < month.count() < bars.count()


def test_provider_frames_with_dates_in_the_index(spark):
    def provider(symbol, period):
        columns = ["Open", "High", "Low", "Close", "Adj Close", "Volume"]
        frame = pd.DataFrame([[1.0] * 6], columns=columns, index=pd.to_datetime(["2024-01-02"]))
        return frame if symbol == "GOOD" else frame.drop(columns="Close")

    symbols = spark.createDataFrame([("GOOD",), ("BAD",)], "symbol string")
    rows = {r.symbol: r for r in fetch_history(symbols, provider).collect()}
    assert rows["GOOD"].status == "ok" and rows["GOOD"].Date.startswith("2024-01-02")
    assert rows["BAD"].status == "error" and "Close" in rows["BAD"].message


def test_rounding_takes_exact_ties_to_the_even_digit(spark):
    cases = {1500000000000005.0: "1500000000000000.00", 2828744448457745.0: "2828744448457740.00",
             1.0049999999999997: "1.01", -2.675: "-2.68", 0.125: "0.13", 1e15: "1000000000000000.00"}
    df = spark.createDataFrame([(k, v) for k, v in cases.items()], "x double, wanted string")
    assert [r for r in df.select("x", "wanted", round_numeric("x").cast("string").alias("got")).collect()
            if r.wanted != r.got] == []


DATES = pd.to_datetime(["2024-03-01", "2024-03-28"])


def made_up_provider(symbol, period):
    """Answers that stand for a history service: frames by date, failures and nothing."""
    if symbol == "FAIL":
        raise ConnectionError("made-up failure")
    if symbol == "NONE":
        return None
    frame = pd.DataFrame(9.0, index=DATES, columns=["Open", "High", "Low", "Close", "Adj Close", "Volume"])
    return frame.drop(columns="Volume") if symbol == "LACK" else frame


def test_update_asks_for_the_shortest_period_that_closes_each_gap(spark, scratch_dir):
    as_of = dt.date(2024, 3, 28)
    stored = {"NOW": "2024-03-28", "LATE": "2024-03-22", "WEEK": "2024-03-24", "MONTH": "2024-02-29", "FAIL": "2023-03-29",
              "OLD": "1999-01-04", "GONE": "2024-01-02"}
    lines = [(f"symbol_hist/{s}", d, 1.0, 1.0, 1.0, 1.0, 1.0, 5.0, s, 1, dt.datetime(2024, 3, 28)) for s, d in stored.items()]
    spark.createDataFrame(lines, schemas.PRICE_BARS).write.parquet(f"{scratch_dir}/price_bars")
    listed = [s for s in stored if s != "GONE"] + ["NEW", "NEW", "NONE", "LACK", None]
    directory = spark.createDataFrame(list(enumerate(listed)), "line_no long, nasdaq_symbol string")

    def update():
        bars = update_price_history(spark, directory, made_up_provider, scratch_dir, as_of)
        return {(r.symbol, str(r.transaction_date)): r.close for r in bars.collect()}

    first = update()
    log = spark.read.parquet(f"{scratch_dir}/fetch_runs").collect()
    assert {(r.symbol, r.requested_period, r.status) for r in log} == {
        ("LATE", "1mo", "ok"), ("WEEK", "5d", "ok"), ("MONTH", "1mo", "ok"), ("FAIL", "1y", "error"), ("OLD", "max", "ok"),
        ("NEW", "max", "ok"), ("NONE", "max", "empty"), ("LACK", "max", "error")}
    assert len(log) == 8
    assert first == {**{(s, d): 1.0 for s, d in stored.items()},
                     **{(s, str(d.date())): 9.0 for s in ("LATE", "WEEK", "MONTH", "OLD", "NEW") for d in DATES}}
    # The second run asks again only where the first found nothing, and changes no bar.
    assert update() == first
    again = spark.read.parquet(f"{scratch_dir}/fetch_runs").groupBy("symbol").count().where("count > 1")
    assert {r.symbol for r in again.collect()} == {"FAIL", "NONE", "LACK"}
