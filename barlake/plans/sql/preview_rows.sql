SELECT * FROM directory ORDER BY line_no LIMIT 20
