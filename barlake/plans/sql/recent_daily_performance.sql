SELECT symbol, transaction_date, open, close, high, low, volume, daily_change_pct, daily_spread, volume_change_pct FROM perf
WHERE transaction_date <= DATE '2026-12-31' AND transaction_date > DATE '2026-12-31' - INTERVAL 1 YEAR
