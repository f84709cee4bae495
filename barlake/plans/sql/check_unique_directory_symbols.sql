SELECT symbol, count(*) AS occurrences FROM directory WHERE symbol IS NOT NULL GROUP BY symbol HAVING count(*) > 1
