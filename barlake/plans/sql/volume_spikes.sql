SELECT symbol, transaction_date, volume, avg_prev_20, volume / avg_prev_20 AS ratio FROM (
  SELECT *, avg(volume) OVER w AS avg_prev_20, count(*) OVER w AS n_prev
  FROM stock WINDOW w AS (PARTITION BY symbol ORDER BY transaction_date ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING))
WHERE n_prev >= 20 AND volume IS NOT NULL AND avg_prev_20 IS NOT NULL AND avg_prev_20 <> 0
  AND volume / avg_prev_20 >= 3
