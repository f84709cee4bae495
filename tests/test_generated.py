"""Generated inputs: Spark expressions agree with plain-Python statements of the rules."""

import datetime as dt
import decimal
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from barlake.functions import parse_trade_date, round_numeric

WHITESPACE = " \t\n\x0b\f\r"
SHAPE = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}(?:$|[ T])")


def python_trade_date(text):
    if text is None:
        return None
    trimmed = text.strip(WHITESPACE)
    if not SHAPE.match(trimmed):
        return None
    try:
        return dt.date.fromisoformat(trimmed[:10])
    except ValueError:
        return None


suffixes = st.sampled_from(["", " 00:00:00-05:00", "T09:30:00", " ", "x", "\t", "00", "-01"])
digits = st.text(alphabet="0123456789", min_size=1, max_size=4)
trade_dates = st.one_of(
    st.none(),
    st.text(max_size=14),
    st.builds(lambda d, s, pad: f"{pad}{d.isoformat()}{s}{pad}", st.dates(), suffixes, st.sampled_from(["", " ", "\n"])),
    st.builds(lambda y, m, d, s: f"{y}-{m}-{d}{s}", digits, digits, digits, suffixes),
)


@settings(max_examples=4, deadline=None)
@given(st.lists(trade_dates, min_size=40, max_size=120))
def test_trade_date_rule(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    got = [r[0] for r in df.select(parse_trade_date("t")).collect()]
    assert got == [python_trade_date(v) for v in values]


def python_round(x):
    if x is None:
        return None
    if x != x or x in (float("inf"), float("-inf")):
        return None
    fifteen = decimal.Decimal(f"{x:.14e}")
    if abs(fifteen) >= decimal.Decimal("1e20"):
        return None
    return float(fifteen.quantize(decimal.Decimal("0.01"), rounding=decimal.ROUND_HALF_UP))


@settings(max_examples=4, deadline=None)
@given(st.lists(st.one_of(st.none(), st.floats(allow_nan=True, allow_infinity=True, min_value=None, max_value=None),
                          st.decimals(min_value=-1000, max_value=1000, places=3).map(float)), min_size=40, max_size=120))
def test_database_rounding(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [None if r[0] is None else float(r[0]) for r in df.select(round_numeric("x")).collect()]
    assert got == [python_round(v) for v in values]
