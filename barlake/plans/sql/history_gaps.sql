, spans AS (SELECT symbol, min(transaction_date) AS first, max(transaction_date) AS last FROM bars GROUP BY symbol),
trading AS (
  SELECT day, row_number() OVER (ORDER BY day) AS number
  FROM (SELECT transaction_date AS day, count(*) AS held FROM bars GROUP BY ALL)
  WHERE 10 * held >= (SELECT count(*) FROM spans WHERE day BETWEEN first AND last)
),
missing AS (
  SELECT s.symbol, t.day, t.number - row_number() OVER (PARTITION BY s.symbol ORDER BY t.day) AS run
  FROM spans s JOIN trading t ON t.day BETWEEN s.first AND s.last
  ANTI JOIN bars b ON b.symbol = s.symbol AND b.transaction_date = t.day
),
gaps AS (
  SELECT symbol, min(day) AS first_day, max(day) AS last_day, count(*) AS missing_days FROM missing GROUP BY symbol, run
)
SELECT symbol, first_day, last_day, missing_days,
  CASE WHEN first_day > newest - 5 THEN '5d'
       WHEN first_day > newest - INTERVAL 1 MONTH THEN '1mo' WHEN first_day > newest - INTERVAL 3 MONTH THEN '3mo'
       WHEN first_day > newest - INTERVAL 6 MONTH THEN '6mo' WHEN first_day > newest - INTERVAL 1 YEAR THEN '1y'
       WHEN first_day > newest - INTERVAL 2 YEAR THEN '2y' WHEN first_day > newest - INTERVAL 5 YEAR THEN '5y'
       WHEN first_day > newest - INTERVAL 10 YEAR THEN '10y' ELSE 'max' END AS period
FROM gaps, (SELECT max(transaction_date) AS newest FROM bars)
