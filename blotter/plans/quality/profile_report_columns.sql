WITH profiled (table_name, names) AS (
    VALUES ('police_incidents', ['category', 'descript', 'incident_ts', 'address']),
           ('fire_calls', ['call_date', 'call_type', 'hospital_timestamp', 'unit_type']),
           ('service_requests', ['created_date', 'category'])
),
records AS (
    SELECT 'police_incidents' AS table_name, [category, descript, incident_ts::VARCHAR, address] AS cells
    FROM police_incidents
    UNION ALL
    SELECT 'fire_calls', [call_date, call_type, hospital_timestamp::VARCHAR, unit_type] FROM fire_calls
    UNION ALL
    SELECT 'service_requests', [created_date, category] FROM service_requests
),
counts AS (
    SELECT table_name, column_name, value, count(*) AS n
    FROM (
        SELECT table_name, unnest(names) AS column_name, unnest(cells) AS value
        FROM records JOIN profiled USING (table_name)
    )
    GROUP BY ALL
    UNION ALL
    SELECT table_name, unnest(names), NULL, 0 FROM profiled
)
SELECT table_name, column_name, sum(n)::BIGINT AS row_count,
       (sum(n) FILTER (value IS NULL))::BIGINT AS null_count,
       coalesce(sum(n) FILTER (trim(value, ' ') = ''), 0)::BIGINT AS blank_count,
       count(value) AS distinct_count,
       first(if(column_name IN ('incident_ts', 'hospital_timestamp'), left(value, 19), value) ORDER BY n DESC, value)
           FILTER (value IS NOT NULL) AS top_value,
       coalesce(max(n) FILTER (value IS NOT NULL), 0) AS top_count
FROM counts
GROUP BY table_name, column_name
