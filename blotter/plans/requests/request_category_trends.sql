WITH cleaned AS (
    SELECT trim(regexp_replace(lower(category), ' +', ' ', 'g'), ' ') AS name, date_trunc('month', created) AS month
    FROM dated_requests
    WHERE name <> ''
),
series AS (
    SELECT name, month, count(cleaned.month) AS n
    FROM (
        SELECT name, unnest(generate_series(min(month), max(max(month)) OVER (), INTERVAL 1 MONTH)) AS month
        FROM cleaned GROUP BY name
    ) LEFT JOIN cleaned USING (name, month)
    GROUP BY name, month
)
SELECT name AS category, strftime(month, '%Y-%m') AS month_year, n AS requests,
       CASE WHEN row_number() OVER in_order >= 12 THEN avg(n) OVER (in_order ROWS 11 PRECEDING) END AS average_12m,
       100 * (n - lag(n, 12) OVER in_order) / nullif(lag(n, 12) OVER in_order, 0) AS change_pct
FROM series
WINDOW in_order AS (PARTITION BY name ORDER BY month)
