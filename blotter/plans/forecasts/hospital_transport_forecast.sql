WITH months AS (
    SELECT month, count(*) AS observed FROM transports GROUP BY month
    UNION ALL
    SELECT max(month) + to_months(unnest([1, 2, 3])), NULL FROM transports
),
line AS (
    SELECT *, datediff('month', TIMESTAMP '2000-01-01', month) AS t,
           regr_intercept(observed, t) OVER () + regr_slope(observed, t) OVER () * t AS trend
    FROM months
    QUALIFY count(observed) OVER () >= 2
)
SELECT strftime(month, '%Y-%m') AS month_year, observed,
       trunc(round(trend + coalesce(avg(observed - trend) OVER (PARTITION BY month(month)), 0), 6))::BIGINT AS count
FROM line
ORDER BY 1
