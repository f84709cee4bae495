SELECT line_no, nasdaq_symbol AS symbol FROM directory
