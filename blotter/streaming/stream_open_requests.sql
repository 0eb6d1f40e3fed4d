SELECT agency_name, category, count(*) AS open_requests, min(updated_date) AS oldest_update
FROM current_requests
WHERE closed_date IS NULL
GROUP BY agency_name, category
