WITH last_deliveries AS (
    SELECT * FROM good_documents QUALIFY row_number() OVER (PARTITION BY offence_id ORDER BY doc_id DESC) = 1
)
SELECT offence_id, incident_ts, category, descript, address FROM police_incidents
UNION ALL
SELECT offence_id, incident_ts, category, descript, address
FROM last_deliveries
WHERE incident_ts > (SELECT coalesce(max(incident_ts), '-infinity') FROM police_incidents)
  AND offence_id NOT IN (SELECT offence_id FROM police_incidents)
