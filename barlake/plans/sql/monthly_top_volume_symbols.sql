SELECT month, rank, symbol, total_volume FROM (
  SELECT month, symbol, total_volume,
    CAST(row_number() OVER (PARTITION BY month ORDER BY total_volume DESC, symbol) AS INTEGER) AS rank
  FROM monthly WHERE total_volume IS NOT NULL)
WHERE rank <= 10
