WITH waits AS (
    SELECT station_area, year(received_timestamp)::INT AS year,
           (epoch_us(on_scene_timestamp) - epoch_us(received_timestamp)) // 1000000 AS wait
    FROM responses
    WHERE on_scene_timestamp >= received_timestamp
    QUALIFY row_number() OVER (PARTITION BY call_number ORDER BY on_scene_timestamp, unit_id) = 1
)
SELECT station_area, year, count(*) AS calls, avg(wait) AS mean_seconds,
       list(wait ORDER BY wait)[(9 * count(*) + 9) // 10] AS p90_seconds
FROM waits
GROUP BY station_area, year
