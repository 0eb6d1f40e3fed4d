WITH RECURSIVE dense AS (
    SELECT floor(latitude * 1000)::INT AS y, floor(longitude * 1000)::INT AS x, count(*) AS thefts
    FROM offences
    WHERE is_theft AND abs(latitude) <= 90 AND abs(longitude) <= 180 AND NOT (latitude = 0 AND longitude = 0)
    GROUP BY 1, 2
    HAVING count(*) >= 10
),
reached AS (
    SELECT y, x, thefts, y AS to_y, x AS to_x, thefts AS to_thefts FROM dense
    UNION
    SELECT reached.y, reached.x, reached.thefts, dense.y, dense.x, dense.thefts
    FROM reached JOIN dense ON abs(dense.y - to_y) <= 1 AND abs(dense.x - to_x) <= 1
)
SELECT y, x, thefts, min(to_y) AS spot_y, first(to_x ORDER BY to_y, to_x) AS spot_x,
       count(*) AS spot_cells, sum(to_thefts)::BIGINT AS spot_thefts
FROM reached
GROUP BY y, x, thefts
