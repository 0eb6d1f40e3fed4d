SELECT round_even(100 * count(*) FILTER (contains(capitals, 'STOLEN AUTOMOBILE')) / count(*), 0)::INT AS stolen_pct,
       round_even(100 * count(*) FILTER (contains(capitals, 'THEFT FROM LOCKED AUTO')) / count(*), 0)::INT AS theft_pct
FROM flagged_incidents
WHERE (is_crime OR category IS NULL) AND year(incident_ts) = 2016
HAVING count(*) > 0
