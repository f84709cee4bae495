SELECT month, rank, symbol, transaction_date, daily_change_pct FROM (
  SELECT CAST(date_trunc('month', transaction_date) AS DATE) AS month, symbol, transaction_date, daily_change_pct,
    CAST(row_number() OVER (PARTITION BY date_trunc('month', transaction_date)
                            ORDER BY abs(daily_change_pct) DESC, symbol, transaction_date) AS INTEGER) AS rank
  FROM perf WHERE daily_change_pct IS NOT NULL)
WHERE rank <= 10
