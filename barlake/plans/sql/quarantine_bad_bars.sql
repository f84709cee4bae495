SELECT source_file, trade_date, open, high, low, close, adj_close, volume, symbol, fetch_id, fetched_at,
  CASE WHEN parsed_date IS NULL THEN 'bad_date' ELSE 'no_symbol' END AS reason
FROM keyed2 WHERE parsed_date IS NULL OR bar_symbol IS NULL
