SELECT doc_id,
       CASE WHEN every.doc IS NULL THEN 'not_an_object'
            WHEN every.offence_id IS NULL THEN 'bad_id'
            WHEN every.incident_ts IS NULL THEN 'bad_time'
            ELSE 'ok' END AS verdict,
       good.offence_id, good.incident_ts, good.category, good.descript, good.address,
       CASE WHEN json_type(good.doc, '$.location.latitude') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
            THEN (good.doc ->> '$.location.latitude')::DOUBLE END AS latitude,
       CASE WHEN json_type(good.doc, '$.location.longitude') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
            THEN (good.doc ->> '$.location.longitude')::DOUBLE END AS longitude
FROM document_fields AS every LEFT JOIN good_documents AS good USING (doc_id)
