, month_values AS (
  SELECT symbol, CAST(date_trunc('month', transaction_date) AS DATE) AS month, max_by(adjusted_close, transaction_date) AS value
  FROM rebased WHERE symbol IN (SELECT symbol FROM stock) GROUP BY ALL
),
placed AS (
  SELECT v.month, v.value / l.value AS growth, count(*) OVER (PARTITION BY v.month) AS n,
    row_number() OVER (PARTITION BY v.month ORDER BY round(l.value / y.value, 9), v.symbol) AS p
  FROM month_values v
  JOIN month_values l ON l.symbol = v.symbol AND l.month = v.month - INTERVAL 1 MONTH
  JOIN month_values y ON y.symbol = v.symbol AND y.month = v.month - INTERVAL 12 MONTH
),
earned AS (
  SELECT month, CAST(1 + 5 * (p - 1) // n AS INTEGER) AS "group", count(*) AS stocks, avg(growth) AS mean_growth
  FROM placed GROUP BY ALL
)
SELECT *, product(mean_growth) OVER (PARTITION BY "group" ORDER BY month) AS level FROM earned
