-- uses: raw_devices
WITH devices AS (
    SELECT *, coalesce(device ->> 'tag', '') AS tag,
        coalesce(device ->> 'tag_carrier_id', '') AS tag_carrier_id, json_keys(device) AS names,
        [
            'id', 'type', 'plc', 'tag', 'RBindex', 'remark', 'process_area', 'carrier_type',
            'tag_carrier_id'
        ] AS standard,
        if(kind = 'active', 'active', file_id::VARCHAR) AS scope,
        regexp_replace(nullif(tag, ''), '^[^.]*\.', '') AS route,
        regexp_replace(nullif(tag_carrier_id, ''), '^[^.]*\.', '') AS carrier_route
    FROM raw_devices
), pool AS (
    SELECT scope, unnest([route, carrier_route]) AS used FROM devices
), checked AS (
    SELECT *, [list_position(names, name) FOR name IN standard IF name IN names] AS places,
        [name FOR name IN names IF NOT list_contains(standard || ['carrier_id'], name)] AS extras,
        (SELECT count(*) FROM pool WHERE scope = d.scope AND used = route) AS uses,
        (SELECT count(*) FROM pool WHERE scope = d.scope AND used = carrier_route) AS carrier_uses
    FROM devices AS d
)
SELECT file_id, kind, plc_no, device_no, tag, tag_carrier_id,
    coalesce(array_to_string([name FOR name IN standard IF (device ->> name) IS NULL], ','), '')
        AS missing_fields,
    coalesce(array_to_string(list_sort(list_distinct(extras)), ','), '') AS extra_fields,
    places = list_sort(places) AS in_order, uses > 1 AS tag_clash,
    carrier_uses > 1 AS carrier_tag_clash,
    missing_fields = '' AND extras = [] AND in_order AND tag <> ''
        AND NOT tag_clash AND NOT carrier_tag_clash AS is_valid
FROM checked
