WITH reports AS (
    SELECT unique_key, address, category, created,
           created > lag(created) OVER (PARTITION BY address, category ORDER BY created, unique_key) + INTERVAL 24 HOUR
               AS after_gap
    FROM dated_requests
    WHERE address <> '' AND category <> ''
),
numbered AS (
    SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY address, category ORDER BY created, unique_key) AS episode
    FROM reports
)
SELECT first(unique_key ORDER BY created, unique_key) AS first_key, address, category,
       min(created) AS started, max(created) AS ended, count(*) AS requests
FROM numbered
GROUP BY address, category, episode
