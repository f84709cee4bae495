SELECT count(*) AS line_count, count(symbol) AS symbol_count FROM directory
