SELECT line_no, symbol, position FROM (
  SELECT line_no, nasdaq_symbol AS symbol, row_number() OVER (ORDER BY line_no) AS position FROM directory)
WHERE position > 0 AND position <= 3000
