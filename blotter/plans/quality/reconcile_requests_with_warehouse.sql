SELECT unique_key,
       CASE WHEN store.updated_date IS NULL THEN 'missing'
            WHEN warehouse.updated_date > store.updated_date THEN 'outdated'
            WHEN warehouse.updated_date < store.updated_date THEN 'ahead'
            ELSE 'withdrawn' END AS finding,
       store.updated_date AS store_updated, warehouse.updated_date AS warehouse_updated
FROM current_requests AS store FULL JOIN warehouse_requests AS warehouse USING (unique_key)
WHERE store_updated IS DISTINCT FROM warehouse_updated
  AND (warehouse_updated IS NOT NULL OR created >= (SELECT min(created_date) FROM warehouse_requests))
