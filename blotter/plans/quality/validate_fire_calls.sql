SELECT call_number, unit_id, updated_timestamp, call_date, call_day,
       CASE WHEN call_date IS NULL THEN 'date_null'
            WHEN call_date = '' THEN 'date_empty'
            WHEN call_day IS NULL THEN 'date_invalid'
            WHEN hospital_timestamp < received_timestamp THEN 'hospital_before_call'
            ELSE 'ok' END AS verdict
FROM dated_calls
