SELECT line_no, nasdaq_symbol AS symbol FROM directory
WHERE nasdaq_symbol IS NOT NULL
  AND nasdaq_symbol NOT IN (
    SELECT coalesce(symbol, split_part(regexp_extract(source_file, '[^/]*$'), '.', 1)) FROM price_bars
    WHERE coalesce(symbol, split_part(regexp_extract(source_file, '[^/]*$'), '.', 1)) IS NOT NULL)
