SELECT symbol, transaction_date, count(DISTINCT fetched_at) AS deliveries, count(DISTINCT close) AS close_values,
  min(adj_close) AS adj_close_min, max(adj_close) AS adj_close_max
FROM accepted GROUP BY ALL
HAVING count(DISTINCT close) >= 2 OR min(adj_close) < max(adj_close)
