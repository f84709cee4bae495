SELECT * FROM price_bars WHERE close IS NULL
