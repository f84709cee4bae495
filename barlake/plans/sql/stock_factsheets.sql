, highs AS (
  SELECT *, max(adjusted_close) OVER (PARTITION BY symbol ORDER BY transaction_date) AS high
  FROM rebased WHERE symbol IN (SELECT symbol FROM stock)
),
whole AS (
  SELECT symbol, min(transaction_date) AS first_date, max(transaction_date) AS last_date,
    max_by(adjusted_close, transaction_date) / min_by(adjusted_close, transaction_date) AS total_growth,
    min(adjusted_close / high) AS worst_fall
  FROM highs GROUP BY symbol
),
moves AS (
  SELECT symbol, count(*) AS days,
    CASE WHEN count(*) >= 250 AND stddev_pop(mean_growth) >= 1e-9 THEN regr_slope(growth, mean_growth) END AS beta
  FROM growth JOIN (SELECT transaction_date, avg(growth) AS mean_growth FROM growth GROUP BY ALL) USING (transaction_date)
  GROUP BY symbol
)
SELECT symbol, first_date, last_date, total_growth, worst_fall, coalesce(days, 0) AS growth_days, beta
FROM whole LEFT JOIN moves USING (symbol)
