WITH thefts AS (
    SELECT district, dayofweek(incident_ts) * 24 + hour(incident_ts) AS slot
    FROM offences
    WHERE is_theft AND district IS NOT NULL AND incident_ts IS NOT NULL
),
grid AS (
    SELECT district, slot, count(thefts.slot) AS n
    FROM (SELECT district, unnest(range(168)) AS slot FROM thefts GROUP BY district)
    LEFT JOIN thefts USING (district, slot)
    GROUP BY district, slot
)
SELECT district, (slot // 24 + 1)::INT AS day_of_week, (slot % 24)::INT AS hour, n AS thefts,
       100 * n / sum(n) OVER (PARTITION BY district) AS share_pct,
       share_pct / nullif(100 * sum(n) OVER (PARTITION BY slot) / sum(n) OVER (), 0) AS city_ratio
FROM grid
