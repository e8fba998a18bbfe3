-- uses: json_documents
SELECT model, type_name, black_roof
FROM (
    SELECT (entry ->> 'model')::BIGINT AS model, entry ->> 'type_name' AS type_name,
        entry ->> 'black_roof' AS black_roof, file_id, place
    FROM (FROM json_documents WHERE kind = 'models'),
        unnest(json_extract(document, '$[*]')) WITH ORDINALITY AS e(entry, place)
    UNION ALL BY NAME
    SELECT * FROM model_map
)
WHERE model IS NOT NULL AND type_name IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY model ORDER BY file_id DESC NULLS LAST, place DESC) = 1
