WITH centred AS (
    SELECT station_area, t, change - avg(change) OVER (PARTITION BY station_area) AS z
    FROM (SELECT *, y - lag(y) OVER (PARTITION BY station_area ORDER BY t) AS change FROM station_series)
)
SELECT later.station_area, lag::INT AS lag, count(later.z * earlier.z) AS pairs,
       sum(later.z * earlier.z) / nullif(sum(later.z * later.z), 0) AS autocorrelation
FROM (SELECT *, unnest(range(1, 13)) AS lag FROM centred) AS later
LEFT JOIN centred AS earlier ON earlier.station_area = later.station_area AND earlier.t = later.t - lag
GROUP BY 1, 2
