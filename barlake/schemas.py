"""Declared schemas of the lake's tables and the warehouse tables."""

from __future__ import annotations

from pyspark.sql import types as T

# Symbol directory as stored in the lake: one row per line of the exchange's
# pipe-delimited file, with its position in that file.
LISTINGS = T.StructType(
    [
        T.StructField("line_no", T.LongType(), False),
        T.StructField("nasdaq_traded", T.StringType(), True),
        T.StructField("symbol", T.StringType(), True),
        T.StructField("security_name", T.StringType(), True),
        T.StructField("listing_exchange", T.StringType(), True),
        T.StructField("market_category", T.StringType(), True),
        T.StructField("etf", T.StringType(), True),
        T.StructField("round_lot_size", T.DoubleType(), True),
        T.StructField("test_issue", T.StringType(), True),
        T.StructField("financial_status", T.StringType(), True),
        T.StructField("cqs_symbol", T.StringType(), True),
        T.StructField("nasdaq_symbol", T.StringType(), True),
        T.StructField("nextshares", T.StringType(), True),
    ]
)
DIRECTORY_COLUMNS = [f.name for f in LISTINGS.fields]
DIRECTORY_TEXT_COLUMNS = [
    f.name for f in LISTINGS.fields if isinstance(f.dataType, T.StringType)
]

# Raw header names of the directory file, in file order (the exchange's spelling).
DIRECTORY_FILE_HEADERS = [
    "Nasdaq Traded",
    "Symbol",
    "Security Name",
    "Listing Exchange",
    "Market Category",
    "ETF",
    "Round Lot Size",
    "Test Issue",
    "Financial Status",
    "CQS Symbol",
    "NASDAQ Symbol",
    "NextShares",
]

# One row per history download attempt.
FETCH_RUNS = T.StructType(
    [
        T.StructField("fetch_id", T.LongType(), False),
        T.StructField("symbol", T.StringType(), False),
        T.StructField("requested_period", T.StringType(), False),
        T.StructField("requested_at", T.TimestampType(), False),
        T.StructField("status", T.StringType(), False),
        T.StructField("message", T.StringType(), True),
    ]
)

# Staged daily bars: one row per line of a staged CSV object, typed.
PRICE_BARS = T.StructType(
    [
        T.StructField("source_file", T.StringType(), False),
        T.StructField("trade_date", T.StringType(), True),
        T.StructField("open", T.DoubleType(), True),
        T.StructField("high", T.DoubleType(), True),
        T.StructField("low", T.DoubleType(), True),
        T.StructField("close", T.DoubleType(), True),
        T.StructField("adj_close", T.DoubleType(), True),
        T.StructField("volume", T.DoubleType(), True),
        T.StructField("symbol", T.StringType(), True),
        T.StructField("fetch_id", T.LongType(), True),
        T.StructField("fetched_at", T.TimestampType(), False),
    ]
)
STAGED_COLUMNS = [f.name for f in PRICE_BARS.fields]

# Merged bars, and the two warehouse fact tables (stock_data, etf_data).
BARS = T.StructType(
    [
        T.StructField("transaction_date", T.DateType(), False),
        T.StructField("open", T.DoubleType(), True),
        T.StructField("high", T.DoubleType(), True),
        T.StructField("low", T.DoubleType(), True),
        T.StructField("close", T.DoubleType(), True),
        T.StructField("adj_close", T.DoubleType(), True),
        T.StructField("volume", T.LongType(), True),
        T.StructField("symbol", T.StringType(), False),
    ]
)
BAR_COLUMNS = [f.name for f in BARS.fields]

# Longest symbol the fact tables accept (VARCHAR(10) in the warehouse DDL).
SYMBOL_MAX_LENGTH = 10
# Longest text the directory table accepts (VARCHAR(255) in the warehouse DDL).
DIRECTORY_TEXT_MAX_LENGTH = 255

# Header of a staged bar CSV object; the newer layout appends a symbol column.
BAR_FILE_HEADERS = ["Date", "Open", "High", "Low", "Close", "Adj Close", "Volume"]

# Raw text schema for staged bar CSV objects of the newer layout
# (``symbol_hist/<SYMBOL>``) and the older layout (``hist/<SYMBOL>.csv``).
# Volume is read as text: gap-filled frames write whole numbers as ``20.0``.
BAR_FILE_SCHEMA = T.StructType(
    [
        T.StructField("Date", T.StringType(), True),
        T.StructField("Open", T.DoubleType(), True),
        T.StructField("High", T.DoubleType(), True),
        T.StructField("Low", T.DoubleType(), True),
        T.StructField("Close", T.DoubleType(), True),
        T.StructField("Adj Close", T.DoubleType(), True),
        T.StructField("Volume", T.StringType(), True),
        T.StructField("symbol", T.StringType(), True),
    ]
)
BAR_FILE_SCHEMA_NO_SYMBOL = T.StructType(BAR_FILE_SCHEMA.fields[:-1])
