WITH thefts AS (
    SELECT offence_id, address, incident_ts FROM offences WHERE is_theft AND address <> '' AND incident_ts IS NOT NULL
)
SELECT offence_id,
       count(*) FILTER (created >= incident_ts - INTERVAL 30 DAY) AS requests_30d,
       first(unique_key ORDER BY created DESC, unique_key DESC) AS last_request_key,
       first(category ORDER BY created DESC, unique_key DESC) AS last_request_category
FROM thefts
LEFT JOIN dated_requests ON dated_requests.address = thefts.address AND created < incident_ts
GROUP BY offence_id
