WITH origins AS (
    SELECT station_area, max(t) - unnest(range(3, 15)) AS origin
    FROM station_series GROUP BY station_area HAVING count(*) >= 39
),
lines AS (
    SELECT station_area, origin, regr_intercept(y, t) AS intercept, regr_slope(y, t) AS slope,
           unnest([1, 2, 3]) AS horizon
    FROM origins JOIN station_series USING (station_area)
    WHERE t <= origin
    GROUP BY station_area, origin
),
trials AS (
    SELECT station_area, horizon,
           max(y) FILTER (t = origin + horizon) AS actual,
           (max(y) FILTER (t = origin))::DOUBLE AS last_value,
           (max(y) FILTER (t = origin + horizon - 12))::DOUBLE AS last_year,
           intercept + slope * (origin + horizon)
               + avg(y - intercept - slope * t) FILTER (t <= origin AND (origin + horizon - t) % 12 = 0) AS trend_season
    FROM lines JOIN station_series USING (station_area)
    GROUP BY station_area, origin, horizon, intercept, slope
)
SELECT station_area, model, horizon, avg(abs(forecast - actual)) AS mae, sqrt(avg((forecast - actual) ^ 2)) AS rmse
FROM trials UNPIVOT (forecast FOR model IN (last_value, last_year, trend_season))
GROUP BY station_area, model, horizon
