SELECT offence_id, doc_id, incident_ts, category, descript, address
FROM good_documents
QUALIFY row_number() OVER (PARTITION BY offence_id ORDER BY doc_id DESC) = 1
