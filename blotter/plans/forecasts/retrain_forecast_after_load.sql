WITH observed AS (
    SELECT version, month, count(*) AS y
    FROM (
        SELECT unnest([1, 2]) AS version, month FROM transports
        UNION ALL
        SELECT 2, date_trunc('month', hospital_timestamp)
        FROM newer_calls WHERE unit_type = 'MEDIC' AND hospital_timestamp IS NOT NULL
    )
    GROUP BY version, month
),
line AS (
    SELECT *, datediff('month', TIMESTAMP '2000-01-01', month) AS t,
           regr_intercept(y, t) OVER whole + regr_slope(y, t) OVER whole * t AS trend
    FROM (
        FROM observed
        UNION ALL
        SELECT version, max(month) + to_months(unnest([1, 2, 3])), NULL
        FROM observed GROUP BY version HAVING count(*) >= 2
    )
    WINDOW whole AS (PARTITION BY version)
)
SELECT version, strftime(month, '%Y-%m') AS month_year,
       trend + coalesce(avg(y - trend) OVER (PARTITION BY version, month(month)), 0) AS forecast,
       (SELECT y FROM observed WHERE observed.version = 2 AND observed.month = line.month) AS actual
FROM line
QUALIFY y IS NULL
