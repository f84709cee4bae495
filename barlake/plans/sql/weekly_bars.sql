SELECT symbol, CAST(date_trunc('week', transaction_date) AS DATE) AS week,
  arg_min(open, transaction_date) FILTER (WHERE open IS NOT NULL AND NOT isnan(open)) AS open,
  max(high) FILTER (WHERE NOT isnan(high)) AS high, min(low) FILTER (WHERE NOT isnan(low)) AS low,
  arg_max(close, transaction_date) FILTER (WHERE close IS NOT NULL AND NOT isnan(close)) AS close,
  CAST(sum(volume) AS BIGINT) AS volume, count(*) AS bars
FROM bars GROUP BY ALL
