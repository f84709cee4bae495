SELECT * FROM bars
WHERE transaction_date <= DATE '2026-12-31' AND transaction_date > DATE '2026-12-31' - INTERVAL 1 YEAR
