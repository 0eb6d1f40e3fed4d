SELECT run_date, strftime(created_date, '%Y') AS year, category, count(*) AS count,
       (sum(count(*)) OVER (PARTITION BY run_date, year))::BIGINT AS total_count,
       100 * count(*) / total_count AS percentage
FROM (VALUES (DATE '2024-03-01'), (DATE '2024-03-08')) AS runs (run_date)
JOIN warehouse_requests ON created_date < run_date + INTERVAL 4 HOUR
GROUP BY 1, 2, 3
QUALIFY row_number() OVER (PARTITION BY run_date, year ORDER BY count(*) DESC, category NULLS LAST) = 1
