SELECT ['district_year', 'district', 'year', 'all'][grouping(district, year) + 1] AS level, district, year,
       count(*) AS total_count,
       100 * count(*) FILTER (says_stolen) / count(*) AS stolen_pct,
       100 * count(*) FILTER (says_theft) / count(*) AS theft_pct
FROM (SELECT *, year(incident_ts)::INT AS year FROM flagged_incidents WHERE is_crime)
GROUP BY CUBE (district, year)
HAVING count(*) > 0
