WITH counts AS (
    SELECT year(incident_ts)::INT AS year, category, count(*) AS offences, count(DISTINCT incident_number) AS incidents
    FROM offences
    WHERE is_crime AND incident_ts IS NOT NULL
    GROUP BY 1, 2
)
SELECT now.*,
       100 * now.offences / sum(now.offences) OVER (PARTITION BY now.year) AS share_pct,
       (rank() OVER (PARTITION BY now.year ORDER BY now.offences DESC))::INT AS rank,
       100 * (now.offences - earlier.offences) / earlier.offences AS change_pct
FROM counts AS now
LEFT JOIN counts AS earlier ON earlier.category = now.category AND earlier.year = now.year - 1
