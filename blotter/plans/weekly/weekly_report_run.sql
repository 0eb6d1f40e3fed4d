SELECT 1 AS position, 'crime_analysis_job' AS job, 1 AS attempt,
       count(DISTINCT coalesce(strftime(incident_ts, '%Y-%m'), '')) FILTER (is_crime)
       + count(DISTINCT dayofweek(incident_ts)) FILTER (is_theft AND incident_ts BETWEEN '2016-01-01' AND '2017-01-01')
       + count(DISTINCT hour(incident_ts)) FILTER (is_theft AND incident_ts >= '2017-05-11') AS stored_rows
FROM flagged_incidents
UNION ALL
SELECT 2, 'hospital_transport_forecast', 1, if(count(DISTINCT month) >= 2, count(DISTINCT month) + 3, 0)
FROM transports
UNION ALL
SELECT 3, 'monthly_top_call_type', 2, count(DISTINCT date_trunc('month', call_day))
FROM dated_calls WHERE call_day >= '2018-01-01'
UNION ALL
SELECT 4, 'yearly_top_request_category', 2, count(DISTINCT left(created_date, 4))
FROM service_requests
ORDER BY 1
