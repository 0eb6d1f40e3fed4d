WITH RECURSIVE links AS MATERIALIZED (SELECT unique_key, duplicate_of FROM current_requests),
traced AS (
    SELECT unique_key, unique_key AS root_key, 0 AS depth
    FROM links
    WHERE duplicate_of IS NULL OR duplicate_of NOT IN (SELECT unique_key FROM links)
    UNION ALL
    SELECT links.unique_key, root_key, depth + 1 FROM links JOIN traced ON links.duplicate_of = traced.unique_key
)
SELECT unique_key, root_key, depth, nullif(count(root_key) OVER (PARTITION BY root_key), 0) AS group_size
FROM links LEFT JOIN traced USING (unique_key)
