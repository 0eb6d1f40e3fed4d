-- Definitions that the statements beside the queries share, in DuckDB's SQL.
WITH flagged_incidents AS (
    SELECT *,
           coalesce(category NOT IN ('NON-CRIMINAL', 'SECONDARY CODES', 'WARRANTS'), false) AS is_crime,
           coalesce(contains(descript, 'STOLEN AUTOMOBILE'), false) AS says_stolen,
           coalesce(contains(descript, 'THEFT FROM LOCKED AUTO'), false) AS says_theft,
           coalesce(category = 'LARCENY/THEFT' AND says_theft, false) AS is_theft,
           translate(descript, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS capitals
    FROM police_incidents
),
offences AS (SELECT DISTINCT ON (offence_id) * FROM flagged_incidents),
dated_calls AS (
    SELECT *,
           CASE WHEN regexp_matches(call_date, '^\d{4}-\d\d-\d\d') AND call_date >= '0001'
                THEN try_cast(left(call_date, 10) AS DATE) END AS call_day
    FROM fire_calls
),
responses AS (
    SELECT * FROM dated_calls
    QUALIFY row_number() OVER (PARTITION BY call_number, unit_id ORDER BY updated_timestamp DESC) = 1
),
newer_calls AS (
    SELECT * FROM warehouse_calls
    WHERE call_date > (SELECT coalesce(max(call_day), '-infinity') FROM dated_calls)
),
request_versions AS (
    SELECT *,
           CASE WHEN regexp_matches(created_date, '^\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
                     AND created_date >= '0001'
                THEN try_cast(left(created_date, 19) AS TIMESTAMP) END AS created
    FROM service_requests
),
current_requests AS (
    SELECT * FROM request_versions
    QUALIFY row_number() OVER (PARTITION BY unique_key ORDER BY updated_date DESC) = 1
),
dated_requests AS (SELECT * FROM current_requests WHERE created IS NOT NULL),
newer_requests AS (
    SELECT * FROM warehouse_requests
    WHERE date_trunc('second', created_date) > (SELECT coalesce(max(created), '-infinity') FROM request_versions)
),
document_objects AS (
    -- DuckDB lets a comma before a closing bracket pass, which JSON does not.
    SELECT doc_id,
           CASE WHEN json_type(try_cast(body AS JSON)) = 'OBJECT'
                     AND NOT regexp_matches(regexp_replace(body, '"([^"\\]|\\.)*"', '""', 'g'), ',\s*[\]}]')
                THEN body::JSON END AS doc
    FROM incident_documents
),
document_fields AS (
    SELECT doc_id, doc,
           CASE WHEN regexp_full_match(doc ->> 'offence_id', '-?\d+')
                THEN try_cast(doc ->> 'offence_id' AS BIGINT) END AS offence_id,
           coalesce(doc ->> '$.timestamp."$date"', doc ->> 'timestamp') AS time_text,
           CASE WHEN regexp_full_match(time_text, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\dZ')
                     AND time_text >= '0001'
                THEN try_cast(left(time_text, 19) AS TIMESTAMP) END AS incident_ts,
           CASE WHEN json_type(doc, '$.category') = 'VARCHAR' THEN doc ->> 'category' END AS category,
           CASE WHEN json_type(doc, '$.descript') = 'VARCHAR' THEN doc ->> 'descript' END AS descript,
           CASE WHEN json_type(doc, '$.address') = 'VARCHAR' THEN doc ->> 'address' END AS address
    FROM document_objects
),
good_documents AS (SELECT * FROM document_fields WHERE offence_id IS NOT NULL AND incident_ts IS NOT NULL),
transports AS (
    SELECT station_area, date_trunc('month', hospital_timestamp) AS month
    FROM fire_calls
    WHERE unit_type = 'MEDIC' AND hospital_timestamp IS NOT NULL
),
station_series AS (
    SELECT station_area, month, count(transports.month) AS y,
           row_number() OVER (PARTITION BY station_area ORDER BY month) - 1 AS t
    FROM (
        SELECT station_area,
               unnest(generate_series(min(month), max(max(month)) OVER (), INTERVAL 1 MONTH)) AS month
        FROM transports WHERE station_area IS NOT NULL GROUP BY station_area
    ) LEFT JOIN transports USING (station_area, month)
    GROUP BY station_area, month
)
