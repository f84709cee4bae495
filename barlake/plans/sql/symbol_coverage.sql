SELECT s.symbol, s.first_date, s.last_date, s.bar_count,
  (SELECT count(*) FROM generate_series(s.first_date, s.last_date, INTERVAL 1 DAY) g(d)
   WHERE dayofweek(d) BETWEEN 1 AND 5
     AND NOT EXISTS (SELECT 1 FROM bars b WHERE b.symbol = s.symbol AND b.transaction_date = CAST(g.d AS DATE))) AS missing_weekdays
FROM (SELECT symbol, min(transaction_date) AS first_date, max(transaction_date) AS last_date, count(*) AS bar_count
      FROM bars GROUP BY symbol) s
