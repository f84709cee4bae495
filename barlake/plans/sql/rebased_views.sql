, usable AS (
  SELECT symbol, transaction_date AS day, fetched_at, max(adj_close) AS value
  FROM accepted WHERE adj_close > 0 AND isfinite(adj_close) GROUP BY ALL
),
calendar AS (
  SELECT symbol, day, max_by(value, fetched_at) AS newest, lead(day) OVER (PARTITION BY symbol ORDER BY day) AS next_day
  FROM usable GROUP BY symbol, day
),
pairs AS (
  SELECT c.symbol, c.day, max_by(a.value, a.fetched_at) AS value, max_by(b.value, a.fetched_at) AS next
  FROM calendar c JOIN usable a ON a.symbol = c.symbol AND a.day = c.day
  JOIN usable b ON b.symbol = c.symbol AND b.day = c.next_day AND b.fetched_at = a.fetched_at
  GROUP BY ALL
),
steps AS (
  SELECT c.symbol, c.day, coalesce(p.value, c.newest) AS value, coalesce(p.next, n.newest) AS next
  FROM calendar c LEFT JOIN pairs p ON p.symbol = c.symbol AND p.day = c.day
  LEFT JOIN calendar n ON n.symbol = c.symbol AND n.day = c.next_day
),
-- 1 where a day and the next come from one delivery.
changes AS (
  SELECT *, coalesce(lead(value) OVER (PARTITION BY symbol ORDER BY day) / next, 1) AS change FROM steps
),
rebased AS (
  SELECT symbol, day AS transaction_date,
    value * product(change) OVER (PARTITION BY symbol ORDER BY day DESC ROWS UNBOUNDED PRECEDING) AS adjusted_close
  FROM changes
),
growth AS (
  SELECT symbol, transaction_date, adjusted_close / previous AS growth
  FROM (
    SELECT *, lag(adjusted_close) OVER w AS previous, lag(transaction_date) OVER w AS previous_date
    FROM rebased WHERE symbol IN (SELECT symbol FROM stock)
    WINDOW w AS (PARTITION BY symbol ORDER BY transaction_date))
  WHERE transaction_date - previous_date <= 7
)
