WITH missed AS (
    SELECT ((SELECT max(call_day) FROM dated_calls) - call_date + 1)::INT AS look_back_days
    FROM warehouse_calls ANTI JOIN fire_calls USING (call_number, unit_id)
)
SELECT look_back_days, count(*) AS responses, (sum(count(*)) OVER shorter)::BIGINT AS recovered,
       100 * sum(count(*)) OVER shorter / sum(count(*)) OVER () AS recovered_pct
FROM missed
WHERE look_back_days > 0
GROUP BY look_back_days
WINDOW shorter AS (ORDER BY look_back_days)
