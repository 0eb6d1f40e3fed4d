WITH times AS (
    SELECT 'service_requests' AS dataset, created AS dated, 0 AS loaded_by FROM request_versions
    UNION ALL SELECT 'service_requests', date_trunc('second', created_date), 1 FROM newer_requests
    UNION ALL SELECT 'fire_calls', call_day::TIMESTAMP, 0 FROM dated_calls
    UNION ALL SELECT 'fire_calls', call_date::TIMESTAMP, 1 FROM newer_calls
),
runs (dataset, run) AS (VALUES ('service_requests', 1), ('service_requests', 2), ('fire_calls', 1), ('fire_calls', 2))
SELECT dataset, run, max(dated) FILTER (loaded_by < run) AS mark,
       count(*) FILTER (loaded_by = run) AS inserted_rows, count(loaded_by) AS store_rows
FROM runs LEFT JOIN times USING (dataset)
GROUP BY dataset, run
