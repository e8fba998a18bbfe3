-- uses: json_documents
SELECT file_id, kind, config_key, plc_no::INT AS plc_no,
    document -> ('$.config."' || config_key || '"') AS items
FROM json_documents,
    unnest(json_keys(document, '$.config')) WITH ORDINALITY AS k(config_key, plc_no)
WHERE kind IN ('active', 'draft')
