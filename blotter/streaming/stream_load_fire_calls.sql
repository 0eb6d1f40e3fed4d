SELECT DISTINCT call_number, unit_id, updated_timestamp, call_day, call_type, unit_type, hospital_timestamp
FROM dated_calls
WHERE call_day IS NOT NULL
