SELECT symbol, CAST(date_trunc('month', transaction_date) AS DATE) AS month,
  avg(close) AS avg_close_price, CAST(sum(volume) AS BIGINT) AS total_volume,
  avg(high - low) AS avg_daily_movement
FROM etf GROUP BY ALL
