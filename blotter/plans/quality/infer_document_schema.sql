WITH RECURSIVE fields AS (
    SELECT doc_id, NULL::VARCHAR AS path, doc AS value FROM document_objects WHERE doc IS NOT NULL
    UNION ALL
    SELECT doc_id, concat_ws('.', path, name), value -> ('/' || replace(replace(name, '~', '~0'), '/', '~1'))
    FROM (SELECT *, unnest(json_keys(value)) AS name FROM fields WHERE json_type(value) = 'OBJECT')
)
SELECT path,
       CASE WHEN json_type(value) = 'VARCHAR' THEN 'string'
            WHEN json_type(value) IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN 'number'
            ELSE lower(json_type(value)) END AS json_type,
       count(DISTINCT doc_id) AS documents,
       100 * count(DISTINCT doc_id) / (SELECT count(doc) FROM document_objects) AS share_pct
FROM fields
WHERE path IS NOT NULL
GROUP BY 1, 2
