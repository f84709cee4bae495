SELECT symbol, last_ok_at, last_staged_at, last_date, CAST(CAST(last_ok_at AS DATE) - last_date AS INTEGER) AS days_behind
FROM (SELECT symbol, max(requested_at) AS last_ok_at FROM fetch_runs WHERE status = 'ok' GROUP BY symbol)
FULL JOIN (SELECT symbol, max(fetched_at) AS last_staged_at, max(transaction_date) AS last_date FROM accepted GROUP BY symbol)
USING (symbol)
