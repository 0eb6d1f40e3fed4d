SELECT hour(incident_ts)::INT AS hour, count(*) AS count
FROM flagged_incidents
WHERE category = 'LARCENY/THEFT' AND contains(capitals, 'THEFT FROM LOCKED AUTO') AND year(incident_ts) = 2016
GROUP BY 1
ORDER BY 1
