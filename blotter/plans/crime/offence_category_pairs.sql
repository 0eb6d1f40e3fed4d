WITH members AS (
    SELECT incident_number, category, count(*) OVER (PARTITION BY category) AS incidents
    FROM police_incidents
    WHERE category IS NOT NULL
    GROUP BY incident_number, category
)
SELECT a.category AS category_a, b.category AS category_b, count(*) AS together,
       a.incidents AS incidents_a, b.incidents AS incidents_b,
       count(*) * (SELECT count(DISTINCT incident_number) FROM members) / (a.incidents * b.incidents) AS lift
FROM members AS a
JOIN members AS b ON a.incident_number = b.incident_number AND a.category < b.category
GROUP BY a.category, b.category, a.incidents, b.incidents
