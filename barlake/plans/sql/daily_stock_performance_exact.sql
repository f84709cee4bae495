SELECT symbol, transaction_date, open, close, high, low, volume, daily_change_pct, daily_spread,
  volume_change_pct_exact AS volume_change_pct FROM perf
