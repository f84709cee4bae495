, delivered AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY symbol, transaction_date, fetched_at
      ORDER BY fetch_id DESC NULLS LAST, open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST,
               close DESC NULLS LAST, adj_close DESC NULLS LAST, volume DESC NULLS LAST) AS place
    FROM accepted)
  WHERE place = 1
),
compared AS (
  SELECT *, row(open, high, low, close, adj_close, volume) AS now,
    lag(row(open, high, low, close, adj_close, volume)) OVER (PARTITION BY symbol, transaction_date ORDER BY fetched_at) AS before
  FROM delivered
)
SELECT symbol, transaction_date, open, high, low, close, adj_close, volume, fetched_at AS valid_from,
  lead(fetched_at) OVER (PARTITION BY symbol, transaction_date ORDER BY fetched_at) AS valid_to
FROM compared WHERE before IS NULL OR now IS DISTINCT FROM before
