-- uses: areas_and_carriers
SELECT kind,
    row_number() OVER (PARTITION BY kind ORDER BY sort_order NULLS LAST, code)::INT AS list_no,
    code, code_name, description, sort_order
FROM areas_and_carriers
