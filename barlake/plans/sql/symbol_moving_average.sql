SELECT * FROM mavg WHERE symbol = 'AMZN'
