WITH keyed AS MATERIALIZED ${keyed_registrations}
SELECT 'dim_car_brand' AS table_name, car_brand_id AS id, brand AS value_1, model AS value_2 FROM keyed
UNION SELECT 'dim_car_color', car_color_id, color, NULL FROM keyed
UNION SELECT 'dim_car_kind', car_kind_id, kind, NULL FROM keyed
UNION SELECT 'dim_car_body', car_body_id, body, NULL FROM keyed
UNION SELECT 'dim_car_purpose', car_purpose_id, purpose, NULL FROM keyed
UNION SELECT 'dim_car_fuel', car_fuel_id, fuel, NULL FROM keyed
UNION SELECT 'dim_operation', operation_id, oper_code, oper_name FROM keyed
UNION SELECT 'dim_customer', customer_id, person, reg_addr_koatuu FROM keyed
UNION SELECT 'dim_department', dep_id, dep_code::VARCHAR, dep FROM keyed
