SELECT symbol, transaction_date, adj_close, previous_adj_close,
  CASE WHEN previous_adj_close IS NULL OR previous_adj_close = 0 OR adj_close IS NULL THEN NULL
       ELSE round(TRY_CAST(printf('%.14e', (adj_close - previous_adj_close) / previous_adj_close * 100) AS DECIMAL(38,18)), 2) END AS return_pct
FROM (SELECT symbol, transaction_date, adj_close,
        lag(adj_close) OVER (PARTITION BY symbol ORDER BY transaction_date) AS previous_adj_close FROM stock)
