SELECT call_number, unit_id, updated_timestamp, call_date, call_type, hospital_timestamp,
       count(DISTINCT updated_timestamp) OVER response AS versions, count(*) OVER response AS input_rows
FROM fire_calls
WINDOW response AS (PARTITION BY call_number, unit_id)
QUALIFY row_number() OVER (PARTITION BY call_number, unit_id ORDER BY updated_timestamp DESC) = 1
