-- One row, with a map from code to name for each kind.
SELECT map_from_entries(list((code, code_name)) FILTER (kind = 'body')) AS body_names,
    map_from_entries(list((code, code_name)) FILTER (kind = 'color')) AS color_names,
    map_from_entries(list((code, code_name)) FILTER (kind = 'platform')) AS platform_names,
    map_from_entries(list((code, code_name)) FILTER (kind = 'carrier')) AS carrier_names
FROM code_dictionary
