WITH pieces AS (
    SELECT station_area, dispatch_timestamp, available_timestamp,
           unnest(range(date_trunc('day', dispatch_timestamp), available_timestamp, INTERVAL 1 DAY)) AS midnight
    FROM responses
    WHERE station_area IS NOT NULL AND dispatch_timestamp < available_timestamp
),
instants AS (SELECT DISTINCT station_area, midnight, greatest(midnight, dispatch_timestamp) AS instant FROM pieces)
SELECT station_area, midnight::DATE AS day, count(*) AS peak_responses, instant AS peak_at
FROM instants JOIN pieces USING (station_area, midnight)
WHERE dispatch_timestamp <= instant AND instant < available_timestamp
GROUP BY station_area, midnight, instant
QUALIFY row_number() OVER (PARTITION BY station_area, midnight ORDER BY count(*) DESC, instant) = 1
