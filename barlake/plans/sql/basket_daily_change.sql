SELECT symbol, transaction_date, daily_change_pct FROM perf
WHERE symbol IN ('META', 'AAPL', 'AMZN', 'NFLX', 'GOOGL')
