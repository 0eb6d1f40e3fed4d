SELECT unique_key, created_date, closed_date, updated_date, status, agency_name, category,
       CASE WHEN is_stored THEN 'kept'
            WHEN count(*) OVER (PARTITION BY unique_key) = 1 THEN 'inserted'
            ELSE 'updated' END AS action
FROM (
    SELECT *, true AS is_stored FROM current_requests
    UNION ALL BY NAME
    SELECT * REPLACE (strftime(created_date, '%Y-%m-%d %H:%M:%S') AS created_date), false AS is_stored
    FROM warehouse_requests
)
QUALIFY row_number() OVER (PARTITION BY unique_key ORDER BY updated_date DESC, is_stored DESC) = 1
