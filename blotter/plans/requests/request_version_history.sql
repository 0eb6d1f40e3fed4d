WITH versions AS (
    SELECT unique_key, updated_date, status, agency_name, category FROM warehouse_requests
    UNION
    SELECT unique_key, updated_date, status, agency_name, category
    FROM service_requests ANTI JOIN warehouse_requests USING (unique_key, updated_date)
),
starts AS (
    SELECT * FROM versions
    WINDOW in_order AS (PARTITION BY unique_key ORDER BY updated_date)
    QUALIFY row_number() OVER in_order = 1
        OR status IS DISTINCT FROM lag(status) OVER in_order
        OR agency_name IS DISTINCT FROM lag(agency_name) OVER in_order
        OR category IS DISTINCT FROM lag(category) OVER in_order
)
SELECT unique_key, (row_number() OVER periods)::INT AS period, status, agency_name, category,
       updated_date AS valid_from, lead(updated_date) OVER periods AS valid_to
FROM starts
WINDOW periods AS (PARTITION BY unique_key ORDER BY updated_date)
