SELECT count(*) AS valid_count FROM directory WHERE nasdaq_symbol IN (SELECT symbol FROM bars)
