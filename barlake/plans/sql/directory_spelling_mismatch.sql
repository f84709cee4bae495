SELECT d.line_no, d.symbol, d.nasdaq_symbol,
  (SELECT count(*) FROM bars b WHERE b.symbol = d.nasdaq_symbol) AS bar_count
FROM directory d
WHERE d.symbol IS NOT NULL AND d.nasdaq_symbol IS NOT NULL AND d.symbol <> d.nasdaq_symbol
