SELECT transaction_date, members, mean_growth,
  100 * product(mean_growth) OVER (ORDER BY transaction_date ROWS UNBOUNDED PRECEDING) AS index_level
FROM (SELECT transaction_date, count(*) AS members, avg(growth) AS mean_growth FROM growth GROUP BY transaction_date)
