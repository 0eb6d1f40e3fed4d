SELECT friday::DATE AS as_of, hour(incident_ts)::INT AS hour, count(*) AS count,
       100 * count(*) / sum(count(*)) OVER (PARTITION BY as_of) AS share_pct
FROM generate_series(TIMESTAMP '2004-01-02', TIMESTAMP '2018-05-11', INTERVAL 7 DAY) AS fridays (friday)
JOIN flagged_incidents ON incident_ts >= friday - INTERVAL 365 DAY AND incident_ts < friday
WHERE is_theft
GROUP BY 1, 2
