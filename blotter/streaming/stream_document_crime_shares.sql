SELECT year(incident_ts)::INT AS year, month(incident_ts)::INT AS month,
       count(*) FILTER (contains(descript, 'STOLEN AUTOMOBILE')) AS stolen_count,
       count(*) FILTER (contains(descript, 'THEFT FROM LOCKED AUTO')) AS theft_count,
       count(*) AS total_count,
       100 * stolen_count / total_count AS stolen_pct, 100 * theft_count / total_count AS theft_pct
FROM good_documents
WHERE category NOT IN ('NON-CRIMINAL', 'SECONDARY CODES', 'WARRANTS')
GROUP BY 1, 2
