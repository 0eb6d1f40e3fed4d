SELECT 'police' AS dataset, offence_id AS event_id, incident_ts AS event_ts, category AS kind, address, neighborhood
FROM offences
UNION ALL
SELECT 'fire', call_number, received_timestamp, call_type, address, neighborhood
FROM fire_calls
QUALIFY row_number() OVER (PARTITION BY call_number ORDER BY updated_timestamp DESC, unit_id) = 1
UNION ALL
SELECT 'request', unique_key, created, category, address, neighborhood
FROM current_requests
