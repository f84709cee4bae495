SELECT symbol, count(*) AS bar_count, min(transaction_date) AS first_date, max(transaction_date) AS last_date
FROM bars WHERE symbol NOT IN (SELECT symbol FROM directory WHERE symbol IS NOT NULL)
GROUP BY symbol
