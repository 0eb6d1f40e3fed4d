SELECT strftime(month, '%Y-%m') AS month_year, (row_number() OVER (ORDER BY month))::INT AS position, count(*) AS count
FROM transports
GROUP BY month
QUALIFY position > 50 AND row_number() OVER (ORDER BY month DESC) > 2
ORDER BY 2
