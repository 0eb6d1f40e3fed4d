SELECT year(call_day)::INT AS year, month(call_day)::INT AS month, call_type AS top_call_type,
       count(*) AS top_call_type_count, 100 * count(*) / sum(count(*)) OVER (PARTITION BY year, month) AS percentage
FROM dated_calls
WHERE call_day >= '2018-01-01'
GROUP BY 1, 2, 3
QUALIFY row_number() OVER (PARTITION BY year, month ORDER BY count(*) DESC, call_type NULLS LAST) = 1
ORDER BY 1, 2
