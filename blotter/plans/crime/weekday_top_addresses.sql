WITH addresses AS (
    SELECT (dayofweek(incident_ts) + 1)::INT AS dayOfWeek, address, count(*) AS n
    FROM flagged_incidents
    WHERE category = 'LARCENY/THEFT' AND contains(capitals, 'THEFT FROM LOCKED AUTO') AND year(incident_ts) = 2016
    GROUP BY 1, 2
)
SELECT dayOfWeek, list({'street': address, 'count': n} ORDER BY n DESC, address NULLS LAST)[:5] AS topStreets,
       sum(n)::BIGINT AS totalThefts
FROM addresses
GROUP BY 1
ORDER BY 1
