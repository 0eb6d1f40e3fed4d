WITH monthly AS (
    SELECT 'monthly' AS report, year(incident_ts)::INT AS year, month(incident_ts)::INT AS month,
           count(*) FILTER (says_stolen) AS stolen_count, count(*) FILTER (says_theft) AS theft_count,
           count(*) AS total_count
    FROM flagged_incidents WHERE is_crime GROUP BY ALL
),
streets AS (
    SELECT (dayofweek(incident_ts) + 1)::INT AS dayOfWeek,
           regexp_extract(address, '^\d+[[:space:]][A-Z0-9 ]+') AS street, count(*) AS n,
           row_number() OVER (PARTITION BY dayOfWeek ORDER BY n DESC, street NULLS LAST) AS place
    FROM flagged_incidents
    WHERE is_theft AND incident_ts BETWEEN '2016-01-01' AND '2017-01-01'
    GROUP BY 1, 2
),
weekday AS (
    SELECT 'weekday' AS report, dayOfWeek, list({'street': street, 'count': n} ORDER BY place) AS topStreets,
           sum(n)::BIGINT AS totalThefts
    FROM streets WHERE place <= 5 GROUP BY ALL
),
hourly AS (
    SELECT 'hourly' AS report, hour(incident_ts)::INT AS hour, count(*) AS count
    FROM flagged_incidents WHERE is_theft AND incident_ts >= '2017-05-11' GROUP BY ALL
)
SELECT report, year, month, dayOfWeek, hour, stolen_count, theft_count, total_count,
       100 * stolen_count / total_count AS stolen_pct, 100 * theft_count / total_count AS theft_pct,
       topStreets, totalThefts, count
FROM (FROM monthly UNION ALL BY NAME FROM weekday UNION ALL BY NAME FROM hourly)
