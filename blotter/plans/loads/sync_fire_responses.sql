SELECT call_number, unit_id, updated_timestamp, call_date::VARCHAR AS call_date, call_type, hospital_timestamp
FROM warehouse_calls AS warehouse
WHERE NOT EXISTS (
    SELECT * FROM responses AS store
    WHERE (store.call_number, store.unit_id) = (warehouse.call_number, warehouse.unit_id)
      AND store.updated_timestamp >= warehouse.updated_timestamp
)
UNION ALL
SELECT call_number, unit_id, store.updated_timestamp, store.call_date, store.call_type, store.hospital_timestamp
FROM responses AS store LEFT JOIN warehouse_calls AS warehouse USING (call_number, unit_id)
WHERE coalesce(store.updated_timestamp >= warehouse.updated_timestamp,
               call_day < (SELECT min(call_date) FROM warehouse_calls),
               true)
