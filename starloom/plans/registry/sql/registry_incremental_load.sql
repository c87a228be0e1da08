-- Members first seen in 2022 come after all earlier ones, and each of the two groups is in the usual order.
WITH aged AS (
    SELECT *,
           min(file_year) OVER (PARTITION BY car_info_id) = 2022 AS new_info,
           min(file_year) OVER (PARTITION BY car_brand_id) = 2022 AS new_brand,
           min(file_year) OVER (PARTITION BY car_color_id) = 2022 AS new_color,
           min(file_year) OVER (PARTITION BY car_kind_id) = 2022 AS new_kind,
           min(file_year) OVER (PARTITION BY car_body_id) = 2022 AS new_body,
           min(file_year) OVER (PARTITION BY car_purpose_id) = 2022 AS new_purpose,
           min(file_year) OVER (PARTITION BY car_fuel_id) = 2022 AS new_fuel,
           min(file_year) OVER (PARTITION BY operation_id) = 2022 AS new_operation,
           min(file_year) OVER (PARTITION BY customer_id) = 2022 AS new_customer,
           min(file_year) OVER (PARTITION BY dep_id) = 2022 AS new_dep
    FROM ${keyed_registrations}
), renumbered AS (
    SELECT dense_rank() OVER (ORDER BY new_info, aged.car_info_id) AS car_info_id,
           dense_rank() OVER (ORDER BY new_brand, aged.car_brand_id) AS car_brand_id,
           dense_rank() OVER (ORDER BY new_color, aged.car_color_id) AS car_color_id,
           dense_rank() OVER (ORDER BY new_kind, aged.car_kind_id) AS car_kind_id,
           dense_rank() OVER (ORDER BY new_body, aged.car_body_id) AS car_body_id,
           dense_rank() OVER (ORDER BY new_purpose, aged.car_purpose_id) AS car_purpose_id,
           dense_rank() OVER (ORDER BY new_fuel, aged.car_fuel_id) AS car_fuel_id,
           dense_rank() OVER (ORDER BY new_operation, aged.operation_id) AS operation_id,
           dense_rank() OVER (ORDER BY new_customer, aged.customer_id) AS customer_id,
           dense_rank() OVER (ORDER BY new_dep, aged.dep_id) AS dep_id,
           date_id, n_reg_new
    FROM aged
)
SELECT * FROM renumbered WHERE date_id IS NOT NULL
