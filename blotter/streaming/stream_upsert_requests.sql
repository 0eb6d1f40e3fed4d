SELECT unique_key, updated_date, created_date, closed_date, status, agency_name, category
FROM current_requests
