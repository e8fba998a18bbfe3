-- uses: fct_position_current_all
SELECT *
FROM fct_position_current_all JOIN (
    VALUES ('empty_vehicle_id_with_carrier', 'carrier_id 非 0，但 vehicle_id 为 --------------。'),
        ('blank_vehicle_id_with_carrier', 'carrier_id 非 0，但 vehicle_id 为空。'),
        ('non_product_prefix', 'carrier_id 非 0，但 vehicle_id 前缀不是 782026 且无项目车编号。')
) AS reasons(abnormal_type, abnormal_reason) USING (abnormal_type)
