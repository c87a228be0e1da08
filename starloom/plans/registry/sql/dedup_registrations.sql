SELECT *, count(*) OVER alike AS copies
FROM ${stage_registrations}
WINDOW alike AS (PARTITION BY person, reg_addr_koatuu, oper_code, oper_name, d_reg, dep_code, dep, brand, model, vin,
                              make_year, color, kind, body, purpose, fuel, capacity, own_weight, total_weight, n_reg_new)
QUALIFY row_number() OVER (alike ORDER BY file_year, line_no) = 1
