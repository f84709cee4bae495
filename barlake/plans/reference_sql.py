"""Reference SQL for the lake queries, in DuckDB's dialect.

Each ``sql/<query>.sql`` file states what one query returns as a SELECT over
the shared views in ``sql/lake_views.sql`` (merged bars, cleaned directory,
fact tables, daily performance, moving averages, monthly summary, fetch
report); those on adjusted series also use ``sql/rebased_views.sql``.  The views read tables named ``listings``, ``price_bars`` and
``fetch_runs``.  The tests run these statements on DuckDB over the same
Parquet tables and compare the results with the Spark queries.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
SHARED_VIEWS = "lake_views"
REBASED_VIEWS = "rebased_views"
ON_REBASED_VIEWS = {"rebase_adjusted_close", "market_index", "correlated_peers", "stock_factsheets", "backtest_momentum"}


def names() -> list[str]:
    """Queries that have reference SQL."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem not in (SHARED_VIEWS, REBASED_VIEWS))


def reference_sql(name: str) -> str:
    """The complete statement for query ``name``: shared views, then its SELECT."""
    views = (SQL_DIR / f"{SHARED_VIEWS}.sql").read_text()
    if name in ON_REBASED_VIEWS:
        views += (SQL_DIR / f"{REBASED_VIEWS}.sql").read_text()
    body = (SQL_DIR / f"{name}.sql").read_text()
    return f"WITH\n{views}\n{body}"
