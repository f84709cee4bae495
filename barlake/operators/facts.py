"""Split merged bars into the stock and ETF fact tables.

The directory is the small side of both joins.  Spark broadcasts it while its
measured size is below ``spark.sql.autoBroadcastJoinThreshold``; beyond that
the join stays a shuffle join, which adaptive execution can still split when
one symbol is hot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake.functions import security_class
from barlake.schemas import BAR_COLUMNS


def directory_keys(
    directory: DataFrame, security: str, key: str = "symbol", extra: list[str] | None = None
) -> DataFrame:
    """Join keys of directory lines of one security class ('stock' or 'etf')."""
    cols = [F.col(key).alias("symbol")] + [F.col(c) for c in (extra or [])]
    return (
        directory.where(security_class("etf") == security)
        .where(F.col(key).isNotNull())
        .select(cols)
    )


def _bars_of_class(
    bars: DataFrame, directory: DataFrame, security: str, key: str
) -> DataFrame:
    keys = directory_keys(directory, security, key)
    return bars.join(keys, "symbol", "inner").select(BAR_COLUMNS)


def stock_bars(bars: DataFrame, directory: DataFrame, key: str = "symbol") -> DataFrame:
    """Bars of listed stocks (directory lines whose ETF flag is 'N').

    The bar's symbol must equal the line's ``key`` column exactly.  A bar
    that matches k stock lines appears k times; bars of unlisted symbols and
    of lines with a blank or unknown flag are left out.  With the default
    key, preferred shares tagged with their request spelling (``ABCD-A``)
    do not match the exchange spelling (``ABCD$A``); ``key="nasdaq_symbol"``
    matches on the request spelling instead.
    """
    return _bars_of_class(bars, directory, "stock", key)


def etf_bars(bars: DataFrame, directory: DataFrame, key: str = "symbol") -> DataFrame:
    """Bars of listed exchange-traded funds (ETF flag 'Y'), as :func:`stock_bars`."""
    return _bars_of_class(bars, directory, "etf", key)


def stock_bar_pairs(
    bars: DataFrame, directory: DataFrame, extra: list[str], key: str = "symbol"
) -> DataFrame:
    """(bar, stock directory line) pairs, carrying the line's ``extra`` columns."""
    keys = directory_keys(directory, "stock", key, extra)
    return bars.join(keys, "symbol", "inner")
