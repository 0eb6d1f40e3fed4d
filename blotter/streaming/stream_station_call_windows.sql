WITH dispatches AS (
    SELECT DISTINCT call_number, unit_id, station_area, dispatch_timestamp
    FROM fire_calls
    WHERE station_area IS NOT NULL AND dispatch_timestamp IS NOT NULL
)
SELECT station_area, window_start, count(*) AS dispatches
FROM (
    SELECT station_area,
           time_bucket(INTERVAL 15 MINUTE, dispatch_timestamp) - to_minutes(unnest([0, 15, 30, 45])) AS window_start
    FROM dispatches
)
GROUP BY station_area, window_start
