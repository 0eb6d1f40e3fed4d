WITH days AS (
    SELECT station_area, received_timestamp::DATE AS day, count(DISTINCT call_number) AS calls,
           min(day) OVER (PARTITION BY station_area) AS first_day
    FROM fire_calls
    WHERE station_area IS NOT NULL AND received_timestamp IS NOT NULL
    GROUP BY 1, 2
),
baselines AS (
    SELECT today.station_area, today.day, today.calls, coalesce(sum(earlier.calls), 0) AS total,
           28 * coalesce(sum(earlier.calls * earlier.calls), 0) - total * total AS spread
    FROM days AS today
    LEFT JOIN days AS earlier
        ON earlier.station_area = today.station_area AND earlier.day BETWEEN today.day - 28 AND today.day - 1
    WHERE today.calls >= 3 AND today.day >= today.first_day + 28
    GROUP BY 1, 2, 3
)
SELECT station_area, day, calls, total / 28 AS baseline_mean, sqrt(spread) / 28 AS baseline_sd
FROM baselines
WHERE 28 * calls - total > 3 * sqrt(spread)
