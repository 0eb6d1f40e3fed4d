WITH calls AS (
    SELECT call_day, call_type, false AS is_new FROM dated_calls
    UNION ALL
    SELECT call_date, call_type, true FROM newer_calls
)
SELECT year(call_day)::INT AS year, month(call_day)::INT AS month, call_type AS top_call_type,
       count(*) AS top_call_type_count, (sum(count(*)) OVER same_month)::BIGINT AS total_calls,
       100 * count(*) / total_calls AS percentage, bool_or(bool_or(is_new)) OVER same_month AS refreshed
FROM calls
WHERE call_day >= '2018-01-01'
GROUP BY 1, 2, 3
WINDOW same_month AS (PARTITION BY year, month)
QUALIFY row_number() OVER (PARTITION BY year, month ORDER BY count(*) DESC, call_type NULLS LAST) = 1
