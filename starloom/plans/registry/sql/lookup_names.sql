SELECT unnest(['dim_car_info', 'dim_car_brand', 'dim_car_color', 'dim_car_kind', 'dim_car_body', 'dim_car_purpose',
               'dim_car_fuel', 'dim_operation', 'dim_customer', 'dim_department']) AS table_name
