"""Ready-made queries over a lake root.

Each function takes a session and the folder holding the lake's tables
(``listings.parquet``, ``price_bars.parquet``, ``fetch_runs.parquet``) and
returns a lazy DataFrame; nothing is collected.  Parameters keep the
dashboard's defaults and can be overridden by keyword.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.operators import (
    adjusted,
    analytics,
    approx,
    bars as bar_ops,
    directory as dir_ops,
    facts,
    forecast,
    gaps,
    growth,
    ingest,
    monitoring,
    peers,
    quality,
    signals,
    versions,
)
from barlake.sources.tables import read_fetch_runs, read_listings, read_price_bars

# As-of date and period of the trailing-period queries when none is given.
DEFAULT_AS_OF = dt.date(2026, 12, 31)
DEFAULT_PERIOD = "1y"


# --- building blocks -------------------------------------------------------


def cleaned_directory(spark: SparkSession, root: str) -> DataFrame:
    """The directory without test listings and the trailer line."""
    return dir_ops.drop_test_issues(read_listings(spark, root))


def merged_bars(spark: SparkSession, root: str) -> DataFrame:
    """The merged bars table: one newest bar per symbol and day."""
    return bar_ops.load_bars(read_price_bars(spark, root))


def accepted(spark: SparkSession, root: str) -> DataFrame:
    """Accepted staged lines with their delivery columns, before the merge."""
    return bar_ops.accepted_lines(read_price_bars(spark, root))


def stock(spark: SparkSession, root: str) -> DataFrame:
    return facts.stock_bars(merged_bars(spark, root), cleaned_directory(spark, root))


def stock_of(spark: SparkSession, root: str, symbols) -> DataFrame:
    """Stock bars of a few symbols, and of lines whose symbol only the object name tells.

    The filter on the raw column lets the scan skip other symbols' row groups.
    """
    staged = read_price_bars(spark, root).where(bar_ops.may_be_of_symbols(symbols))
    return facts.stock_bars(bar_ops.load_bars(staged), cleaned_directory(spark, root))


def etf(spark: SparkSession, root: str) -> DataFrame:
    return facts.etf_bars(merged_bars(spark, root), cleaned_directory(spark, root))


# --- directory ---------------------------------------------------------------


def extract_symbol_directory(spark: SparkSession, root: str) -> DataFrame:
    return cleaned_directory(spark, root)


def classify_securities(spark: SparkSession, root: str) -> DataFrame:
    return dir_ops.classify_securities(cleaned_directory(spark, root))


def count_symbols(spark: SparkSession, root: str) -> DataFrame:
    return dir_ops.count_symbols(cleaned_directory(spark, root))


def symbol_universe(spark: SparkSession, root: str) -> DataFrame:
    return dir_ops.symbol_universe(cleaned_directory(spark, root))


def slice_symbols(spark: SparkSession, root: str, offset: int = 0, limit: int | None = 3000) -> DataFrame:
    return dir_ops.slice_symbols(symbol_universe(spark, root), offset, limit)


def preview_rows(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    return dir_ops.preview(cleaned_directory(spark, root), n)


def directory_spelling_mismatch(spark: SparkSession, root: str) -> DataFrame:
    return dir_ops.spelling_mismatches(cleaned_directory(spark, root), merged_bars(spark, root))


def check_unique_directory_symbols(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_unique(cleaned_directory(spark, root), "symbol")


def check_directory_contract(spark: SparkSession, root: str) -> DataFrame:
    return quality.directory_contract_violations(cleaned_directory(spark, root))


# --- bars ----------------------------------------------------------------------


def load_bars(spark: SparkSession, root: str) -> DataFrame:
    return merged_bars(spark, root)


def quarantine_bad_bars(spark: SparkSession, root: str) -> DataFrame:
    return bar_ops.rejected_lines(read_price_bars(spark, root))


def filter_period(
    spark: SparkSession, root: str, period: str = DEFAULT_PERIOD, as_of=DEFAULT_AS_OF
) -> DataFrame:
    staged = read_price_bars(spark, root).where(bar_ops.may_fall_in_period(period, as_of))
    return bar_ops.filter_period(bar_ops.load_bars(staged), period, as_of)


def symbol_from_filename(spark: SparkSession, root: str) -> DataFrame:
    from barlake.functions import symbol_from_path

    files = (
        read_price_bars(spark, root)
        .select("source_file")
        .where(F.col("source_file").startswith("hist/"))
        .distinct()
    )
    return files.select(
        "source_file",
        symbol_from_path("source_file", "first_dot").alias("symbol_first_dot"),
        symbol_from_path("source_file", "strip_extension").alias("symbol_strip_extension"),
    )


def check_not_null_bars(spark: SparkSession, root: str, column: str = "close") -> DataFrame:
    return quality.check_not_null(read_price_bars(spark, root), column)


def check_bar_contract(spark: SparkSession, root: str) -> DataFrame:
    return quality.bar_contract_violations(read_price_bars(spark, root))


def repeated_staged_lines(spark: SparkSession, root: str) -> DataFrame:
    return quality.repeated_lines(read_price_bars(spark, root))


def ohlc_sanity_check(spark: SparkSession, root: str) -> DataFrame:
    return quality.ohlc_violations(merged_bars(spark, root))


def bar_revisions(spark: SparkSession, root: str) -> DataFrame:
    return monitoring.bar_revisions(accepted(spark, root))


def late_bar_arrivals(spark: SparkSession, root: str, k: int = 30) -> DataFrame:
    return monitoring.late_arrivals(accepted(spark, root), k)


def orphan_bar_symbols(spark: SparkSession, root: str) -> DataFrame:
    return monitoring.orphan_symbols(merged_bars(spark, root), cleaned_directory(spark, root))


def symbol_coverage(spark: SparkSession, root: str) -> DataFrame:
    return monitoring.symbol_coverage(merged_bars(spark, root))


def stale_symbols(spark: SparkSession, root: str, as_of=None, d: int = 7) -> DataFrame:
    if as_of is None:
        # Every accepted (symbol, day) survives the merge, so the newest
        # accepted day is the newest merged day, found without the merge.
        as_of = accepted(spark, root).agg(F.max("transaction_date")).first()[0]
    return monitoring.stale_symbols(merged_bars(spark, root), cleaned_directory(spark, root), as_of, d)


# --- facts ---------------------------------------------------------------------


def stock_data(spark: SparkSession, root: str) -> DataFrame:
    return stock(spark, root)


def etf_data(spark: SparkSession, root: str) -> DataFrame:
    return etf(spark, root)


def check_unique_bars(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_unique(stock(spark, root), "symbol", "transaction_date")


# --- analytics models ------------------------------------------------------------


def previous_volume(spark: SparkSession, root: str) -> DataFrame:
    return analytics.previous_volume(stock(spark, root))


def daily_stock_performance(spark: SparkSession, root: str) -> DataFrame:
    return analytics.daily_performance(stock(spark, root), "truncated")


def daily_stock_performance_exact(spark: SparkSession, root: str) -> DataFrame:
    return analytics.daily_performance(stock(spark, root), "exact")


def moving_averages(spark: SparkSession, root: str) -> DataFrame:
    return analytics.moving_averages(stock(spark, root))


def monthly_summary(spark: SparkSession, root: str) -> DataFrame:
    return analytics.monthly_summary(stock(spark, root))


def etf_monthly_summary(spark: SparkSession, root: str) -> DataFrame:
    return analytics.monthly_summary(etf(spark, root))


def symbol_history(spark: SparkSession, root: str, symbol: str = "AAPL") -> DataFrame:
    return analytics.symbol_history(stock_of(spark, root, [symbol]), symbol)


# --- dashboard questions ---------------------------------------------------------


def top_volume_symbols(spark: SparkSession, root: str, n: int = 100) -> DataFrame:
    return analytics.top_by_volume(stock(spark, root), n)


def symbol_moving_average(spark: SparkSession, root: str, symbol: str = "AMZN") -> DataFrame:
    return analytics.moving_average_series(stock_of(spark, root, [symbol]), symbol)


def basket_daily_change(spark: SparkSession, root: str, symbols=tuple(analytics.MAANG)) -> DataFrame:
    return analytics.basket_daily_change(stock_of(spark, root, symbols), symbols)


def recent_daily_performance(
    spark: SparkSession, root: str, period: str = DEFAULT_PERIOD, as_of=DEFAULT_AS_OF
) -> DataFrame:
    return analytics.recent_daily_performance(stock(spark, root), period, as_of)


# --- signals and rankings --------------------------------------------------------


def moving_average_crossovers(spark: SparkSession, root: str) -> DataFrame:
    return signals.moving_average_crossovers(analytics.moving_averages(stock(spark, root)))


def volume_spikes(spark: SparkSession, root: str, m: float = 3.0) -> DataFrame:
    return signals.volume_spikes(stock(spark, root), m)


def largest_daily_moves(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    return signals.largest_daily_moves(daily_stock_performance(spark, root), k)


def market_breadth(spark: SparkSession, root: str) -> DataFrame:
    return signals.market_breadth(daily_stock_performance(spark, root))


def monthly_top_volume_symbols(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    return signals.monthly_top_volume(monthly_summary(spark, root), n)


def exchange_monthly_volume(spark: SparkSession, root: str) -> DataFrame:
    pairs = facts.stock_bar_pairs(
        merged_bars(spark, root), cleaned_directory(spark, root), ["listing_exchange"]
    )
    return signals.exchange_monthly_volume(pairs)


def approx_distinct_symbols_per_month(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_distinct_symbols_per_month(stock(spark, root))


def approx_change_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_change_quantiles(daily_stock_performance(spark, root))


# --- ingest ------------------------------------------------------------------------


def pending_symbols(spark: SparkSession, root: str) -> DataFrame:
    return ingest.pending_symbols(
        symbol_universe(spark, root), ingest.stored_symbols(read_price_bars(spark, root))
    )


def valid_symbols(spark: SparkSession, root: str) -> DataFrame:
    bar_symbols = accepted(spark, root).select("symbol")
    return ingest.valid_symbols(cleaned_directory(spark, root), bar_symbols)


def count_valid_symbols(spark: SparkSession, root: str) -> DataFrame:
    return ingest.count_valid_symbols(valid_symbols(spark, root))


def fetch_status_report(spark: SparkSession, root: str) -> DataFrame:
    return ingest.fetch_status_report(read_fetch_runs(spark, root)).select(ingest.STATUS_COLUMNS)


def retry_queue(spark: SparkSession, root: str) -> DataFrame:
    return ingest.retry_queue(ingest.fetch_status_report(read_fetch_runs(spark, root)))


def fetch_success_by_month(spark: SparkSession, root: str) -> DataFrame:
    return ingest.fetch_success_by_month(read_fetch_runs(spark, root))


# --- adjusted series ---------------------------------------------------------------


def adjusted_returns(spark: SparkSession, root: str) -> DataFrame:
    return analytics.adjusted_returns(stock(spark, root))


def split_candidates(spark: SparkSession, root: str, threshold: float = 0.25) -> DataFrame:
    return signals.split_candidates(stock(spark, root), threshold)


def rolling_volatility(spark: SparkSession, root: str, window: int = 20) -> DataFrame:
    return analytics.rolling_volatility(stock(spark, root), window)


def fetch_log_consistency(spark: SparkSession, root: str) -> DataFrame:
    return ingest.fetch_log_consistency(read_fetch_runs(spark, root), read_price_bars(spark, root))


# --- history across deliveries -------------------------------------------------------


def bar_version_history(spark: SparkSession, root: str) -> DataFrame:
    return versions.bar_versions(accepted(spark, root))


def delivery_freshness(spark: SparkSession, root: str) -> DataFrame:
    return monitoring.delivery_freshness(read_fetch_runs(spark, root), accepted(spark, root))


def rebase_adjusted_close(spark: SparkSession, root: str) -> DataFrame:
    return adjusted.rebased_closes(accepted(spark, root))


def _growth(spark: SparkSession, root: str) -> DataFrame:
    return adjusted.stock_growth(rebase_adjusted_close(spark, root), cleaned_directory(spark, root))


def market_index(spark: SparkSession, root: str) -> DataFrame:
    return adjusted.market_index(_growth(spark, root))


def correlated_peers(spark: SparkSession, root: str, k: int = 5, m: int = 250) -> DataFrame:
    return peers.correlated_peers(_growth(spark, root), k, m)


def weekly_bars(spark: SparkSession, root: str) -> DataFrame:
    return analytics.weekly_bars(merged_bars(spark, root))


def history_gaps(spark: SparkSession, root: str) -> DataFrame:
    return gaps.history_gaps(merged_bars(spark, root))


def download_failure_causes(spark: SparkSession, root: str) -> DataFrame:
    return monitoring.failure_causes(read_fetch_runs(spark, root))


def stock_factsheets(spark: SparkSession, root: str, m: int = 250) -> DataFrame:
    return growth.stock_factsheets(rebase_adjusted_close(spark, root), cleaned_directory(spark, root), m)


def backtest_momentum(spark: SparkSession, root: str, g: int = 5) -> DataFrame:
    return growth.backtest_momentum(rebase_adjusted_close(spark, root), cleaned_directory(spark, root), g)


def forecast_volume(spark: SparkSession, root: str, cutoff: dt.date = dt.date(2020, 1, 1)) -> DataFrame:
    return forecast.forecast_volume(stock(spark, root), cutoff)
