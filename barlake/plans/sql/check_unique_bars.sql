SELECT symbol, transaction_date, count(*) AS occurrences FROM stock GROUP BY ALL HAVING count(*) > 1
