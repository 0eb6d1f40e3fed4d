WITH cases AS (
    SELECT category, closed_date IS NOT NULL AS is_closed,
           epoch_us(coalesce(closed_date, last_update)) - epoch_us(created) AS age,
           (age // 86400000000)::INT AS days_open
    FROM (SELECT *, max(updated_date) OVER () AS last_update FROM current_requests)
    WHERE age >= 0
),
closings AS (SELECT category, days_open, count(*) AS closed FROM cases WHERE is_closed GROUP BY ALL),
steps AS (
    SELECT category, days_open,
           (SELECT count(*) FROM cases
            WHERE cases.category IS NOT DISTINCT FROM closings.category
              AND cases.days_open >= closings.days_open) AS at_risk,
           closed
    FROM closings
)
SELECT *, 100 * product(1 - closed / at_risk) OVER (PARTITION BY category ORDER BY days_open) AS still_open_pct
FROM steps
