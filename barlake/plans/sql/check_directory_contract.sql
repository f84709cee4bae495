SELECT line_no, column_name, CAST(len AS INTEGER) AS length FROM (
  UNPIVOT (SELECT line_no, length(nasdaq_traded) AS nasdaq_traded, length(symbol) AS symbol,
                  length(security_name) AS security_name, length(listing_exchange) AS listing_exchange,
                  length(market_category) AS market_category, length(etf) AS etf, length(test_issue) AS test_issue,
                  length(financial_status) AS financial_status, length(cqs_symbol) AS cqs_symbol,
                  length(nasdaq_symbol) AS nasdaq_symbol, length(nextshares) AS nextshares
           FROM directory)
  ON COLUMNS(* EXCLUDE (line_no)) INTO NAME column_name VALUE len)
WHERE len > 255
