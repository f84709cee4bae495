SELECT source_file, trade_date, symbol, fetch_id, fetched_at, rule FROM (
  SELECT *, unnest(list_filter([
    CASE WHEN parsed_date IS NULL THEN 'date' END,
    CASE WHEN symbol IS NULL OR regexp_matches(symbol, '^\s*$') THEN 'symbol_missing' END,
    CASE WHEN length(symbol) > 10 THEN 'symbol_length' END,
    CASE WHEN volume IS NOT NULL AND (volume < 0 OR isnan(volume) OR volume <> floor(volume)) THEN 'volume' END,
    CASE WHEN open < 0 OR isnan(open) OR high < 0 OR isnan(high) OR low < 0 OR isnan(low)
           OR close < 0 OR isnan(close) OR adj_close < 0 OR isnan(adj_close) THEN 'price' END
  ], lambda x: x IS NOT NULL)) AS rule
  FROM keyed2)
