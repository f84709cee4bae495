SELECT fetch_id, symbol, issue, lines FROM (
  SELECT coalesce(r.fetch_id, l.fetch_id) AS fetch_id, coalesce(r.symbol, l.line_symbol) AS symbol,
    CASE WHEN r.status IS NULL THEN 'lines_without_attempt'
         WHEN r.status = 'ok' AND l.lines IS NULL THEN 'ok_without_lines'
         WHEN r.status IN ('error', 'empty') AND l.lines IS NOT NULL THEN 'lines_from_failed_attempt' END AS issue,
    CAST(coalesce(l.lines, 0) AS BIGINT) AS lines
  FROM fetch_runs r
  FULL JOIN (SELECT fetch_id, count(*) AS lines, max(symbol) AS line_symbol FROM price_bars
             WHERE fetch_id IS NOT NULL GROUP BY fetch_id) l ON r.fetch_id = l.fetch_id)
WHERE issue IS NOT NULL
