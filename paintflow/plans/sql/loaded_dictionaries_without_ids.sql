-- uses: json_documents, areas_and_carriers
WITH entries AS (
    SELECT l.kind, entry ->> key_field AS code,
        if(l.kind = 'carrier', coalesce(entry ->> 'type_name_cn', ''), NULL) AS code_name,
        coalesce(entry ->> 'description', '') AS description,
        coalesce((entry ->> 'sort_order')::INT, 0) AS sort_order,
        TIMESTAMPTZ '2026-05-31 12:00:00+08' AS updated_at
    FROM (FROM json_documents WHERE kind = 'dictionary'),
        (VALUES ('area', 'process_areas', 'area_name'), ('carrier', 'carrier_types', 'type_code'))
            AS l(kind, list_name, key_field),
        unnest((document -> list_name)::JSON[]) WITH ORDINALITY AS e(entry, place)
    WHERE code IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY l.kind, code ORDER BY file_id DESC, place DESC) = 1
)
SELECT *, false AS is_new FROM areas_and_carriers ANTI JOIN entries USING (kind, code)
UNION ALL BY NAME
SELECT entries.*, known.code IS NULL AS is_new,
    if(known.code IS NULL, entries.updated_at, known.created_at) AS created_at
FROM entries LEFT JOIN areas_and_carriers AS known USING (kind, code)
