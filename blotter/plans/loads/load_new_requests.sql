SELECT unique_key, created_date, updated_date, status, category, address FROM service_requests
UNION ALL
SELECT unique_key, strftime(created_date, '%Y-%m-%d %H:%M:%S'), updated_date, status, category, address
FROM newer_requests
