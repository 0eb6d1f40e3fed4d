SELECT call_number, unit_id,
       CASE WHEN store.updated_timestamp IS NULL THEN 'missing'
            WHEN warehouse.updated_timestamp > store.updated_timestamp THEN 'outdated'
            WHEN warehouse.updated_timestamp < store.updated_timestamp THEN 'ahead'
            ELSE 'withdrawn' END AS finding,
       store.updated_timestamp AS store_updated, warehouse.updated_timestamp AS warehouse_updated
FROM responses AS store FULL JOIN warehouse_calls AS warehouse USING (call_number, unit_id)
WHERE store_updated IS DISTINCT FROM warehouse_updated
  AND (warehouse_updated IS NOT NULL OR call_day >= (SELECT min(call_date) FROM warehouse_calls))
