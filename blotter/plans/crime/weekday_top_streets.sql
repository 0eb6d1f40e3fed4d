WITH streets AS (
    SELECT (dayofweek(incident_ts) + 1)::INT AS dayOfWeek,
           regexp_extract(address, '^\d+[[:space:]][A-Z0-9 ]+') AS street, count(*) AS n,
           row_number() OVER (PARTITION BY dayOfWeek ORDER BY n DESC, street NULLS LAST) AS place
    FROM flagged_incidents
    WHERE is_theft AND incident_ts BETWEEN '2016-01-01' AND '2017-01-01'
    GROUP BY 1, 2
)
SELECT dayOfWeek, list({'street': street, 'count': n} ORDER BY place) AS topStreets, sum(n)::BIGINT AS totalThefts
FROM streets
WHERE place <= 5
GROUP BY 1
ORDER BY 1
