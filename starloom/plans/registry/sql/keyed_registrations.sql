SELECT *,
       dense_rank() OVER (ORDER BY vin NULLS FIRST, capacity NULLS FIRST, own_weight NULLS FIRST,
                                   total_weight NULLS FIRST, make_year NULLS FIRST) AS car_info_id,
       dense_rank() OVER (ORDER BY brand NULLS FIRST, model NULLS FIRST) AS car_brand_id,
       dense_rank() OVER (ORDER BY color NULLS FIRST) AS car_color_id,
       dense_rank() OVER (ORDER BY kind NULLS FIRST) AS car_kind_id,
       dense_rank() OVER (ORDER BY body NULLS FIRST) AS car_body_id,
       dense_rank() OVER (ORDER BY purpose NULLS FIRST) AS car_purpose_id,
       dense_rank() OVER (ORDER BY fuel NULLS FIRST) AS car_fuel_id,
       dense_rank() OVER (ORDER BY oper_code NULLS FIRST, oper_name NULLS FIRST) AS operation_id,
       dense_rank() OVER (ORDER BY person NULLS FIRST, reg_addr_koatuu NULLS FIRST) AS customer_id,
       dense_rank() OVER (ORDER BY dep_code NULLS FIRST, dep NULLS FIRST) AS dep_id,
       CASE WHEN year(d_reg) BETWEEN 2012 AND 2040 THEN d_reg - DATE '2011-12-31' END AS date_id
FROM ${stage_registrations}
