WITH days AS (SELECT call_day FROM dated_calls WHERE call_day IS NOT NULL),
cutoff_1 AS (SELECT max(call_day) FROM (FROM days ORDER BY call_day LIMIT 5000)),
cutoff_2 AS (SELECT max(call_day) FROM (FROM days WHERE call_day > (FROM cutoff_1) ORDER BY call_day LIMIT 5000)),
cutoff_3 AS (SELECT max(call_day) FROM (FROM days WHERE call_day > (FROM cutoff_2) ORDER BY call_day LIMIT 5000))
SELECT * FROM (
    SELECT call_number, unit_id, updated_timestamp, call_day,
           CASE WHEN call_day <= (FROM cutoff_1) THEN 1
                WHEN call_day <= (FROM cutoff_2) THEN 2
                WHEN call_day <= (FROM cutoff_3) THEN 3 END AS run
    FROM dated_calls
)
WHERE run IS NOT NULL
