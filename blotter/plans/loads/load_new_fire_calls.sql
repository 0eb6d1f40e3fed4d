SELECT call_number, unit_id, call_date, call_type, unit_type, hospital_timestamp, updated_timestamp
FROM fire_calls
UNION ALL
SELECT call_number, unit_id, call_date::VARCHAR, call_type, unit_type, hospital_timestamp, updated_timestamp
FROM newer_calls
