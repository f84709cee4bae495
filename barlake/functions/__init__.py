"""Column expressions shared by the operators; all run inside Spark's codegen."""

from barlake.functions.columns import (
    change_pct,
    exact_pct_change,
    is_blank,
    last_path_segment,
    month_start,
    parse_trade_date,
    round_numeric,
    security_class,
    spread,
    symbol_from_path,
    trim_whitespace,
    volume_change_pct,
)

__all__ = [
    "change_pct",
    "exact_pct_change",
    "is_blank",
    "last_path_segment",
    "month_start",
    "parse_trade_date",
    "round_numeric",
    "security_class",
    "spread",
    "symbol_from_path",
    "trim_whitespace",
    "volume_change_pct",
]
