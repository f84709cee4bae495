SELECT symbol, transaction_date,
  CASE WHEN moving_avg_20 > moving_avg_50 AND p20 <= p50 THEN 'golden' ELSE 'death' END AS signal
FROM (
  SELECT *, row_number() OVER w AS pos, lag(moving_avg_20) OVER w AS p20, lag(moving_avg_50) OVER w AS p50
  FROM mavg WINDOW w AS (PARTITION BY symbol ORDER BY transaction_date))
WHERE pos > 50 AND moving_avg_20 IS NOT NULL AND moving_avg_50 IS NOT NULL AND p20 IS NOT NULL AND p50 IS NOT NULL
  AND ((moving_avg_20 > moving_avg_50 AND p20 <= p50) OR (moving_avg_20 < moving_avg_50 AND p20 >= p50))
