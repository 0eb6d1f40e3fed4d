WITH mark AS (SELECT max(call_day) FROM dated_calls)
SELECT call_number, unit_id, call_date::VARCHAR AS call_date, call_type,
       coalesce(call_date <= (FROM mark), false) AS is_late
FROM warehouse_calls ANTI JOIN fire_calls USING (call_number, unit_id)
WHERE call_date > coalesce((FROM mark) - 30, '-infinity')
