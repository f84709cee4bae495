SELECT symbol, last_date, CAST(date_diff('day', last_date, (SELECT max(transaction_date) FROM bars)) AS INTEGER) AS days_stale
FROM (SELECT symbol, max(transaction_date) AS last_date FROM bars
      WHERE symbol IN (SELECT nasdaq_symbol FROM directory WHERE nasdaq_symbol IS NOT NULL) GROUP BY symbol)
WHERE date_diff('day', last_date, (SELECT max(transaction_date) FROM bars)) > 7
