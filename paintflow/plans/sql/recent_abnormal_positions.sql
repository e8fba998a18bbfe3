-- uses: fct_abnormal_vehicle_current
SELECT row_number() OVER (
        ORDER BY vehicle_updated_at DESC NULLS LAST, position_created_at DESC NULLS FIRST,
            position_id DESC
    )::INT AS rank_no,
    position_id, vehicle_id, carrier_id, abnormal_type, process_area, vehicle_updated_at
FROM fct_abnormal_vehicle_current
QUALIFY rank_no <= 20
