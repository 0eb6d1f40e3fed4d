WITH pending AS (
    SELECT 'service_requests' AS dataset, date_trunc('second', created_date) AS dated FROM newer_requests
    UNION ALL
    SELECT 'fire_calls', call_date::TIMESTAMP FROM newer_calls
    UNION ALL
    SELECT 'police_incidents', arg_max(incident_ts, doc_id) AS dated
    FROM good_documents ANTI JOIN police_incidents USING (offence_id)
    GROUP BY offence_id
    HAVING dated > (SELECT coalesce(max(incident_ts), '-infinity') FROM police_incidents)
),
marks AS (
    SELECT 'service_requests' AS dataset, max(created) AS mark FROM request_versions
    UNION ALL SELECT 'fire_calls', max(call_day)::TIMESTAMP FROM dated_calls
    UNION ALL SELECT 'police_incidents', max(incident_ts) FROM police_incidents
)
SELECT dataset, mark, count(dated) AS pending_rows, min(dated) AS oldest_pending, max(dated) AS newest_pending
FROM marks LEFT JOIN pending USING (dataset)
GROUP BY dataset, mark
