WITH pieces AS (
    SELECT unit_id, dispatch_timestamp, available_timestamp,
           unnest(range(date_trunc('month', dispatch_timestamp), available_timestamp, INTERVAL 1 MONTH)) AS month
    FROM responses
    WHERE dispatch_timestamp < available_timestamp
),
edges AS (
    SELECT unit_id, month, epoch_us(greatest(dispatch_timestamp, month)) AS instant, 1 AS step FROM pieces
    UNION ALL
    SELECT unit_id, month, epoch_us(least(available_timestamp, month + INTERVAL 1 MONTH)), -1 FROM pieces
),
stretches AS (
    SELECT unit_id, month, sum(step) OVER in_order AS under_way, lead(instant) OVER in_order - instant AS micros
    FROM edges
    WINDOW in_order AS (PARTITION BY unit_id, month ORDER BY instant)
)
SELECT unit_id, strftime(month, '%Y-%m') AS month_year, sum(micros) / 1000000 AS busy_seconds,
       100 * busy_seconds / (day(last_day(month)) * 86400) AS busy_pct
FROM stretches
WHERE under_way > 0
GROUP BY unit_id, month
