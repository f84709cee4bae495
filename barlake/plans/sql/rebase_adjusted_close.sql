SELECT symbol, transaction_date, adjusted_close FROM rebased
