SELECT CAST(row_number() OVER (ORDER BY total_volume DESC, symbol) AS INTEGER) AS rank, symbol, total_volume
FROM (SELECT symbol, CAST(sum(volume) AS BIGINT) AS total_volume FROM stock GROUP BY symbol HAVING sum(volume) IS NOT NULL)
ORDER BY rank LIMIT 100
