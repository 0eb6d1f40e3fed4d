SELECT year(incident_ts)::INT AS year, month(incident_ts)::INT AS month,
       CASE WHEN year = 2016 THEN count(DISTINCT offence_id) ELSE count(*) END AS row_count,
       count(DISTINCT offence_id) AS offences, min(incident_ts) AS first_ts, max(incident_ts) AS last_ts
FROM police_incidents
GROUP BY 1, 2
