SELECT DISTINCT source_file,
  split_part(regexp_extract(source_file, '[^/]*$'), '.', 1) AS symbol_first_dot,
  regexp_replace(regexp_extract(source_file, '[^/]*$'), '\.csv$', '') AS symbol_strip_extension
FROM price_bars WHERE starts_with(source_file, 'hist/')
