WITH months AS (
    SELECT station_area, month, t, y FROM station_series
    UNION ALL
    SELECT station_area, max(month) + to_months(unnest([1, 2, 3])), max(t) + unnest([1, 2, 3]), NULL
    FROM station_series GROUP BY station_area
),
line AS (
    SELECT *, regr_intercept(y, t) OVER whole + regr_slope(y, t) OVER whole * t AS trend
    FROM months
    WINDOW whole AS (PARTITION BY station_area)
    QUALIFY count(y) OVER whole >= 2
)
SELECT station_area, strftime(month, '%Y-%m') AS month_year, y AS observed, trend,
       trend + coalesce(avg(y - trend) OVER (PARTITION BY station_area, month(month)), 0) AS predicted
FROM line
