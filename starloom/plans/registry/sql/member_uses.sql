-- One row per staged row and lookup dimension, with the member that the row belongs to.
UNPIVOT (SELECT file_year, COLUMNS('_id$') FROM ${keyed_registrations})
ON car_info_id AS dim_car_info, car_brand_id AS dim_car_brand, car_color_id AS dim_car_color,
   car_kind_id AS dim_car_kind, car_body_id AS dim_car_body, car_purpose_id AS dim_car_purpose,
   car_fuel_id AS dim_car_fuel, operation_id AS dim_operation, customer_id AS dim_customer, dep_id AS dim_department
INTO NAME table_name VALUE id
