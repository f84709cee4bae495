SELECT symbol, transaction_date, rule FROM (
  SELECT symbol, transaction_date, unnest(list_filter([
    CASE WHEN high < low THEN 'high_below_low' END,
    CASE WHEN open < low OR open > high THEN 'open_outside_range' END,
    CASE WHEN close < low OR close > high THEN 'close_outside_range' END,
    CASE WHEN open <= 0 OR high <= 0 OR low <= 0 OR close <= 0 OR adj_close <= 0 THEN 'nonpositive_price' END,
    CASE WHEN volume < 0 THEN 'negative_volume' END
  ], lambda x: x IS NOT NULL)) AS rule
  FROM bars)
