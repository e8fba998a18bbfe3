-- uses: real_defects
SELECT *, row_number() OVER ranking::INT AS rank_no,
    sum(defect_count) OVER ranking / sum(defect_count) OVER (PARTITION BY type_name)
        AS cumulative_share
FROM (
    SELECT type_name, ifnull(subtype_manual, subtype) AS defect_class, count(*) AS defect_count,
        count(DISTINCT history_id) AS inspection_count
    FROM real_defects JOIN inspections USING (history_id) LEFT JOIN model_map USING (model)
    GROUP BY ALL
)
WINDOW ranking AS (PARTITION BY type_name ORDER BY defect_count DESC, defect_class NULLS LAST)
