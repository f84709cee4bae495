-- Shared views of the lake in DuckDB's dialect: staged lines with parsed keys,
-- accepted lines, the merged bars, the cleaned directory, the two fact tables
-- and the daily performance and moving-average models.  Each query file is a
-- SELECT over these.
keyed AS (
  SELECT *,
    CASE WHEN regexp_matches(regexp_replace(trade_date, '^\s+|\s+$', '', 'g'),
                             '^[0-9]{4}-[0-9]{2}-[0-9]{2}($|[ T])')
         THEN try_strptime(substr(regexp_replace(trade_date, '^\s+|\s+$', '', 'g'), 1, 10), '%Y-%m-%d')::DATE
    END AS parsed_date,
    CASE WHEN symbol IS NOT NULL AND NOT regexp_matches(symbol, '^\s*$') THEN symbol
         ELSE split_part(regexp_extract(source_file, '[^/]*$'), '.', 1)
    END AS raw_symbol
  FROM price_bars
),
keyed2 AS (
  SELECT *,
    CASE WHEN raw_symbol IS NULL OR regexp_matches(raw_symbol, '^\s*$') THEN NULL ELSE raw_symbol END AS bar_symbol
  FROM keyed
),
accepted AS (
  SELECT parsed_date AS transaction_date, open, high, low, close, adj_close,
         TRY_CAST(volume AS BIGINT) AS volume, bar_symbol AS symbol, fetch_id, fetched_at, source_file
  FROM keyed2
  WHERE parsed_date IS NOT NULL AND bar_symbol IS NOT NULL
),
bars AS (
  SELECT transaction_date, open, high, low, close, adj_close, volume, symbol
  FROM (
    SELECT *, row_number() OVER (
      PARTITION BY symbol, transaction_date
      ORDER BY fetched_at DESC, fetch_id DESC NULLS LAST, open DESC NULLS LAST, high DESC NULLS LAST,
               low DESC NULLS LAST, close DESC NULLS LAST, adj_close DESC NULLS LAST, volume DESC NULLS LAST) AS rn
    FROM accepted)
  WHERE rn = 1
),
directory AS (
  SELECT * FROM listings WHERE test_issue = 'N'
),
classified AS (
  SELECT *,
    CASE upper(regexp_replace(etf, '^\s+|\s+$', '', 'g')) WHEN 'Y' THEN 'etf' WHEN 'N' THEN 'stock' ELSE 'neither' END AS security_class
  FROM directory
),
stock AS (
  SELECT b.* FROM bars b JOIN classified d ON b.symbol = d.symbol WHERE d.security_class = 'stock'
),
etf AS (
  SELECT b.* FROM bars b JOIN classified d ON b.symbol = d.symbol WHERE d.security_class = 'etf'
),
stock_prev AS (
  SELECT *, lag(volume) OVER (PARTITION BY symbol ORDER BY transaction_date) AS previous_volume FROM stock
),
perf AS (
  SELECT symbol, transaction_date, open, close, high, low, volume,
    CASE WHEN open IS NULL OR open = 0 OR close IS NULL THEN NULL
         ELSE round(TRY_CAST(printf('%.14e', (close - open) / open * 100) AS DECIMAL(38,18)), 2) END AS daily_change_pct,
    high - low AS daily_spread,
    CASE WHEN previous_volume IS NULL OR previous_volume = 0 OR volume IS NULL THEN NULL
         ELSE round(TRY_CAST(printf('%.14e', CAST((volume - previous_volume) // previous_volume * 100 AS DOUBLE)) AS DECIMAL(38,18)), 2) END AS volume_change_pct,
    CASE WHEN previous_volume IS NULL OR previous_volume = 0 OR volume IS NULL THEN NULL
         ELSE round(TRY_CAST(printf('%.14e', CAST(volume - previous_volume AS DOUBLE) / CAST(previous_volume AS DOUBLE) * 100) AS DECIMAL(38,18)), 2) END AS volume_change_pct_exact
  FROM stock_prev
),
mavg AS (
  SELECT symbol, transaction_date, close,
    avg(close) OVER (PARTITION BY symbol ORDER BY transaction_date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS moving_avg_20,
    avg(close) OVER (PARTITION BY symbol ORDER BY transaction_date ROWS BETWEEN 49 PRECEDING AND CURRENT ROW) AS moving_avg_50
  FROM stock
),
monthly AS (
  SELECT symbol, CAST(date_trunc('month', transaction_date) AS DATE) AS month,
    avg(close) AS avg_close_price, CAST(sum(volume) AS BIGINT) AS total_volume,
    avg(high - low) AS avg_daily_movement
  FROM stock GROUP BY ALL
),
fetch_latest AS (
  SELECT symbol, status AS latest_status, requested_at AS latest_at, message AS latest_message
  FROM (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY requested_at DESC, fetch_id DESC) AS rn FROM fetch_runs)
  WHERE rn = 1
),
fetch_report AS (
  SELECT l.symbol, l.latest_status, l.latest_at, a.attempts, a.errors, a.empties, a.last_ok_at, l.latest_message
  FROM fetch_latest l JOIN (
    SELECT symbol, count(*) AS attempts, count(*) FILTER (WHERE status = 'error') AS errors,
           count(*) FILTER (WHERE status = 'empty') AS empties,
           max(requested_at) FILTER (WHERE status = 'ok') AS last_ok_at
    FROM fetch_runs GROUP BY symbol) a ON l.symbol = a.symbol
)
