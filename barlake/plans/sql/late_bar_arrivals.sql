SELECT symbol, count(*) AS late_rows, CAST(max(lateness) AS INTEGER) AS max_lateness_days FROM (
  SELECT a.symbol, date_diff('day', a.transaction_date,
           (SELECT max(e.transaction_date) FROM accepted e WHERE e.symbol = a.symbol AND e.fetched_at < a.fetched_at)) AS lateness
  FROM accepted a)
WHERE lateness > 30 GROUP BY symbol
