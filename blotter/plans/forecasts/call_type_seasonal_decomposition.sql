WITH counts AS (
    SELECT call_type, date_trunc('month', received_timestamp) AS month, count(DISTINCT call_number) AS y
    FROM fire_calls
    WHERE call_type IS NOT NULL AND received_timestamp IS NOT NULL
    GROUP BY 1, 2
),
calendar AS (
    SELECT call_type, unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS month
    FROM counts GROUP BY call_type
),
trends AS (
    SELECT call_type, month, coalesce(y, 0) AS calls,
           (lag(calls, 6) OVER in_order + lead(calls, 6) OVER in_order) / 24
               + sum(calls) OVER (in_order ROWS BETWEEN 5 PRECEDING AND 5 FOLLOWING) / 12 AS trend
    FROM calendar LEFT JOIN counts USING (call_type, month)
    WINDOW in_order AS (PARTITION BY call_type ORDER BY month)
)
SELECT call_type, strftime(month, '%Y-%m') AS month_year, calls, trend,
       avg(calls - trend) OVER (PARTITION BY call_type, month(month)) AS seasonal, calls - trend - seasonal AS remainder
FROM trends
