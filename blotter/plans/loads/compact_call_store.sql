SELECT call_number, unit_id, call_date, call_type, updated_timestamp, strftime(call_date, '%Y-%m') AS month_year,
       max(if(updated_timestamp < '2024-03-01', 1, 2)) OVER (PARTITION BY month_year) AS compaction
FROM warehouse_calls
