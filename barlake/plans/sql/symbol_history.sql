SELECT transaction_date, open, high, low, close, volume, symbol FROM stock WHERE symbol = 'AAPL'
