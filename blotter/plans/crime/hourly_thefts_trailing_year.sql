SELECT hour(incident_ts)::INT AS hour, count(*) AS count
FROM flagged_incidents
WHERE is_theft AND incident_ts >= '2017-05-11'
GROUP BY 1
ORDER BY 1
