WITH sightings AS (
    SELECT address, call_number, received_timestamp AS received,
           received > lag(received) OVER (PARTITION BY address ORDER BY received) + INTERVAL 2 HOUR AS after_gap
    FROM fire_calls
    WHERE address <> '' AND received_timestamp IS NOT NULL
)
SELECT address, min(received) AS started, max(received) AS ended, count(DISTINCT call_number) AS calls
FROM (SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY address ORDER BY received) AS session FROM sightings)
GROUP BY address, session
