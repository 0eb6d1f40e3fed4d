SELECT year(incident_ts)::INT AS year, month(incident_ts)::INT AS month,
       count(*) FILTER (says_stolen) AS stolen_count, count(*) FILTER (says_theft) AS theft_count,
       count(*) AS total_count,
       100 * stolen_count / total_count AS stolen_pct, 100 * theft_count / total_count AS theft_pct
FROM flagged_incidents
WHERE is_crime
GROUP BY 1, 2
