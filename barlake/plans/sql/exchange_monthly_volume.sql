SELECT d.listing_exchange, CAST(date_trunc('month', b.transaction_date) AS DATE) AS month,
  CAST(sum(b.volume) AS BIGINT) AS total_volume, count(DISTINCT b.symbol) AS symbols, count(*) AS bars
FROM bars b JOIN classified d ON b.symbol = d.symbol
WHERE d.security_class = 'stock'
GROUP BY ALL
