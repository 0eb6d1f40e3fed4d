SELECT year(incident_ts)::INT AS year,
       count(*) FILTER (is_crime) AS strict_total,
       count(*) AS loose_total,
       count(*) FILTER (is_crime AND says_stolen) AS strict_stolen,
       count(*) FILTER (contains(capitals, 'STOLEN AUTOMOBILE')) AS loose_stolen,
       count(*) FILTER (is_crime AND says_theft) AS strict_theft,
       count(*) FILTER (contains(capitals, 'THEFT FROM LOCKED AUTO')) AS loose_theft
FROM flagged_incidents
WHERE (is_crime OR category IS NULL) AND incident_ts IS NOT NULL
GROUP BY 1
