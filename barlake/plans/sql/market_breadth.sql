SELECT transaction_date,
  count(*) FILTER (WHERE daily_change_pct > 0) AS advancers,
  count(*) FILTER (WHERE daily_change_pct < 0) AS decliners,
  count(*) FILTER (WHERE daily_change_pct = 0) AS unchanged,
  count(*) FILTER (WHERE daily_change_pct IS NULL) AS unknown
FROM perf GROUP BY transaction_date
