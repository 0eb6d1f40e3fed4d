WITH store AS (SELECT coalesce(max(created), '-infinity') AS mark FROM request_versions)
SELECT unique_key, strftime(created_date, '%Y-%m-%d %H:%M:%S') AS created_date, category,
       date_trunc('second', created_date) <= (SELECT mark FROM store) AS is_late
FROM warehouse_requests ANTI JOIN service_requests USING (unique_key)
WHERE date_trunc('second', created_date) > (SELECT mark - INTERVAL 30 DAY FROM store)
