SELECT left(created_date, 4) AS year, category, count(*) AS count,
       (sum(count(*)) OVER (PARTITION BY year))::BIGINT AS total_count, 100 * count(*) / total_count AS percentage
FROM service_requests
WHERE created_date IS NOT NULL
GROUP BY 1, 2
QUALIFY row_number() OVER (PARTITION BY year ORDER BY count(*) DESC, category NULLS LAST) = 1
ORDER BY 1
