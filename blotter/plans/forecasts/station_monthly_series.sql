SELECT station_area, strftime(month, '%Y-%m') AS month_year, t::INT AS t, y,
       y - lag(y) OVER in_order AS change, y - lag(y, 12) OVER in_order AS yearly_change
FROM station_series
WINDOW in_order AS (PARTITION BY station_area ORDER BY month)
