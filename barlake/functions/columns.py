"""Scalar column expressions.

Everything here is built from Spark's native functions, so the expressions
stay inside whole-stage code generation; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnLike = Column | str


def _col(c: ColumnLike) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Characters that count as white space when trimming text: space, tab,
# line feed, vertical tab, form feed and carriage return.
WHITESPACE = " \t\n\u000b\f\r"


def trim_whitespace(c: ColumnLike) -> Column:
    """Strip leading and trailing white space (tabs and line breaks included)."""
    return F.trim(_col(c), F.lit(WHITESPACE))


def is_blank(c: ColumnLike) -> Column:
    """True when the text is empty or only white space; null stays null."""
    return trim_whitespace(c) == ""


def round_numeric(x: ColumnLike, scale: int = 2) -> Column:
    """Round a double the way a database's ``round(x::numeric, scale)`` does.

    The double is first taken to 15 significant digits (what a database keeps
    when it casts double precision to numeric), then rounded half away from
    zero.  So 1.0049999999999997 becomes 1.01, where a plain binary rounding
    would give 1.0.  NaN, infinities and magnitudes from 1e20 give null.
    """
    x = _col(x).cast("double")
    exponent = F.substring_index(F.format_string("%.14e", x), "e", -1).try_cast("int")
    # format_number rounds the exact binary value, a tie to the even digit.
    places = F.greatest(F.lit(0), F.least(F.lit(20), 14 - exponent))
    digits = F.call_function("format_number", x, places)
    small = F.replace(digits, F.lit(","), F.lit("")).try_cast("decimal(38,18)")
    # From 1e15 on, 15 digits end above the units: take the exact whole value
    # in two parts and round that.
    high = F.floor(x / 2.0**32)
    whole = (high.cast("decimal(20,0)") * F.lit(2**32).cast("decimal(10,0)")).cast("decimal(30,3)") + (
        x - high * 2.0**32).cast("decimal(14,3)")
    large = F.when(exponent == 15, F.bround(whole, -1))
    for power in range(16, 20):
        large = large.when(exponent == power, F.bround(whole, 14 - power))
    as_decimal = F.when(exponent < 15, small).otherwise(large.cast("decimal(38,18)"))
    return F.round(as_decimal, scale).cast(f"decimal(38,{scale})")


def exact_pct_change(new: ColumnLike, base: ColumnLike) -> Column:
    """(new - base) / base * 100 in double precision, null when base is null or 0.

    Dividing before multiplying keeps the value equal to the database model's
    ``(new - base) / base * 100``.
    """
    new, base = _col(new), _col(base)
    return F.when(base.isNull() | (base == 0) | new.isNull(), F.lit(None)).otherwise(
        (new.cast("double") - base.cast("double")) / base.cast("double") * 100.0
    )


def change_pct(open_: ColumnLike = "open", close: ColumnLike = "close") -> Column:
    """Percent move from the same day's open to its close, rounded to 2 places.

    Null when open is null or 0, or close is null.
    """
    return round_numeric(exact_pct_change(close, open_), 2)


def spread(high: ColumnLike = "high", low: ColumnLike = "low") -> Column:
    """High minus low, unrounded."""
    return _col(high) - _col(low)


def volume_change_pct(
    volume: ColumnLike = "volume",
    previous: ColumnLike = "previous_volume",
    mode: str = "truncated",
) -> Column:
    """Percent change from the previous bar's volume, rounded to 2 places.

    ``mode="truncated"`` reproduces integer division of whole volumes, which
    truncates the ratio toward zero before multiplying by 100 (+50% and -50%
    give 0, +250% gives 200).  ``mode="exact"`` computes the true percentage.
    Null when the previous volume is null or 0, or the volume is null.
    """
    v, p = _col(volume), _col(previous)
    if mode == "truncated":
        quotient = F.call_function("div", F.try_subtract(v, p), F.nullif(p, F.lit(0)))
        value = F.try_multiply(quotient, F.lit(100)).cast("double")
        return round_numeric(F.when(v.isNotNull(), value), 2)
    if mode == "exact":
        return round_numeric(exact_pct_change(v, p), 2)
    raise ValueError(f"unknown volume change mode: {mode!r}")


def month_start(date: ColumnLike = "transaction_date") -> Column:
    """First day of the calendar month, as a date."""
    return F.trunc(_col(date), "month")


# Pattern of an accepted trade date: a calendar date at the start of the text,
# followed by nothing, a space (time and offset) or 'T' (ISO time).
TRADE_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}(?:$|[ T])"


def parse_trade_date(text: ColumnLike = "trade_date") -> Column:
    """Date of a staged ``trade_date`` text, or null when it has none.

    The text is trimmed of white space and must start with a valid
    ``YYYY-MM-DD`` calendar date followed by nothing, a space or ``T``; any
    time or offset after it is ignored.  Headers, ``NaT``, empty text,
    day-first dates and impossible dates give null.
    """
    trimmed = trim_whitespace(text)
    # The shape check leaves exactly a YYYY-MM-DD prefix for the cast, which
    # then only has to reject impossible calendar dates.
    return F.when(
        trimmed.rlike(TRADE_DATE_PATTERN), F.substring(trimmed, 1, 10).try_cast("date")
    )


def last_path_segment(path: ColumnLike) -> Column:
    """Part of an object path after its last '/'."""
    return F.substring_index(_col(path), "/", -1)


def symbol_from_path(path: ColumnLike, rule: str = "first_dot") -> Column:
    """Symbol encoded in a staged object's name.

    ``first_dot`` keeps the last path segment up to its first '.', so
    ``hist/ABCD.B.csv`` gives ``ABCD``.  ``strip_extension`` removes only a
    final ``.csv``, so the same object gives ``ABCD.B``.
    """
    segment = last_path_segment(path)
    if rule == "first_dot":
        return F.substring_index(segment, ".", 1)
    if rule == "strip_extension":
        return F.regexp_replace(segment, r"\.csv$", "")
    raise ValueError(f"unknown file-name rule: {rule!r}")


def decoded_file_name(c: ColumnLike) -> Column:
    """Decode a percent-encoded file name as Spark reports it in ``_metadata``."""
    return F.url_decode(F.replace(_col(c), F.lit("+"), F.lit("%2B")))


def security_class(etf_flag: ColumnLike = "etf") -> Column:
    """'etf', 'stock' or 'neither' from the directory's text ETF flag.

    The flag is trimmed and compared ignoring case: 'Y' is an ETF, 'N' a
    stock; null, blank or any other text is neither and reaches no fact table.
    """
    flag = F.upper(trim_whitespace(etf_flag))
    return (
        F.when(flag == "Y", F.lit("etf"))
        .when(flag == "N", F.lit("stock"))
        .otherwise(F.lit("neither"))
    )
