SELECT symbol, transaction_date, factor, previous_factor, factor / previous_factor AS factor_change FROM (
  SELECT symbol, transaction_date, factor, lag(factor) OVER (PARTITION BY symbol ORDER BY transaction_date) AS previous_factor
  FROM (SELECT symbol, transaction_date, CASE WHEN adj_close <> 0 THEN close / adj_close END AS factor FROM stock))
WHERE factor IS NOT NULL AND previous_factor IS NOT NULL AND previous_factor <> 0
  AND abs(factor / previous_factor - 1) > 0.25
