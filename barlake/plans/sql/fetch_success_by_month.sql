SELECT CAST(date_trunc('month', timezone('UTC', requested_at)) AS DATE) AS month, count(*) AS attempts,
  count(*) FILTER (WHERE status = 'ok') AS ok, count(*) FILTER (WHERE status = 'empty') AS empty,
  count(*) FILTER (WHERE status = 'error') AS error, count(DISTINCT symbol) AS symbols
FROM fetch_runs GROUP BY 1
