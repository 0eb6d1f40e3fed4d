SELECT offence_id, count(DISTINCT call_number) AS calls,
       first(call_number ORDER BY received_timestamp, call_number) AS first_call_number,
       min(received_timestamp) AS first_received
FROM police_incidents JOIN fire_calls USING (address)
WHERE address <> '' AND received_timestamp BETWEEN incident_ts - INTERVAL 1 HOUR AND incident_ts + INTERVAL 1 HOUR
GROUP BY offence_id
