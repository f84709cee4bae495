SELECT source_file, trade_date, open, high, low, close, adj_close, volume, symbol, fetch_id, fetched_at, count(*) AS copies
FROM price_bars GROUP BY ALL HAVING count(*) > 1
