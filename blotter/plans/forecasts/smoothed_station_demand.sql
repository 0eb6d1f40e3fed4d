WITH counts AS (
    SELECT station_area, date_trunc('day', received_timestamp) AS day, count(DISTINCT call_number) AS y
    FROM fire_calls
    WHERE station_area IS NOT NULL AND received_timestamp IS NOT NULL
    GROUP BY 1, 2
),
calendar AS (
    SELECT station_area, unnest(generate_series(min(day), max(max(day)) OVER (), INTERVAL 1 DAY)) AS day
    FROM counts GROUP BY station_area
),
smoothed AS (
    -- The state is [level, trend, summed absolute error]; a day enters as [count, 0, 0].
    SELECT station_area, count(*)::INT AS days,
           list_reduce(list([coalesce(y, 0)::DOUBLE, 0, 0] ORDER BY day), lambda state, today: [
               0.1 * today[1] + 0.9 * (state[1] + state[2]),
               0.02 * (0.1 * today[1] + 0.9 * (state[1] + state[2]) - state[1]) + 0.98 * state[2],
               state[3] + abs(today[1] - state[1] - state[2])
           ]) AS final
    FROM calendar LEFT JOIN counts USING (station_area, day)
    GROUP BY station_area
)
SELECT station_area, days, final[1] AS level, final[2] AS trend, final[3] / nullif(days - 1, 0) AS mae
FROM smoothed
