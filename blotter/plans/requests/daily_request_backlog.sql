WITH spans AS (
    SELECT agency_name, created::DATE AS opens,
           CASE WHEN closed_date IS NOT NULL THEN greatest(closed_date::DATE, opens) END AS closes
    FROM dated_requests
),
movements AS (
    SELECT agency_name, opens AS day, 1 AS opening, 0 AS closing FROM spans
    UNION ALL
    SELECT agency_name, closes, 0, 1 FROM spans WHERE closes IS NOT NULL
    UNION ALL
    SELECT agency_name, unnest(generate_series(min(opens), max(coalesce(closes, opens)), INTERVAL 1 DAY))::DATE, 0, 0
    FROM spans GROUP BY agency_name
)
SELECT agency_name, day, sum(opening)::BIGINT AS opened, sum(closing)::BIGINT AS closed,
       (sum(opened - closed) OVER (PARTITION BY agency_name ORDER BY day))::BIGINT AS backlog
FROM movements
GROUP BY agency_name, day
