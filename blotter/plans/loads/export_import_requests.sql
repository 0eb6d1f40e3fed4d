SELECT unnest(['json', 'csv']) AS file_format,
       unique_key, created_date, closed_date, category, status_notes, address, latitude
FROM service_requests
