WITH thefts AS (
    SELECT offence_id, address, incident_ts FROM offences WHERE is_theft AND address <> '' AND incident_ts IS NOT NULL
)
SELECT theft.offence_id, theft.address, theft.incident_ts,
       (epoch_us(theft.incident_ts) - epoch_us(max(earlier.incident_ts))) // 1000000 AS seconds_since_last,
       count(*) FILTER (earlier.incident_ts >= theft.incident_ts - INTERVAL 30 DAY) AS thefts_30d,
       count(*) FILTER (earlier.incident_ts >= theft.incident_ts - INTERVAL 365 DAY) AS thefts_365d
FROM thefts AS theft
LEFT JOIN thefts AS earlier ON earlier.address = theft.address AND earlier.incident_ts < theft.incident_ts
GROUP BY 1, 2, 3
