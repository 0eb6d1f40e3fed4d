SELECT neighborhood, strftime(happened, '%Y-%m') AS month_year, count(DISTINCT incident_number) AS incidents,
       count(DISTINCT call_number) AS calls, count(DISTINCT unique_key) AS requests
FROM (
    SELECT neighborhood, incident_ts AS happened, incident_number FROM police_incidents
    UNION ALL BY NAME
    SELECT neighborhood, received_timestamp AS happened, call_number FROM fire_calls
    UNION ALL BY NAME
    SELECT neighborhood, created AS happened, unique_key FROM request_versions
)
WHERE neighborhood IS NOT NULL AND happened IS NOT NULL
GROUP BY 1, 2
