WITH cells AS (
    UNPIVOT ${files_with_all_columns}
    ON reg_addr_koatuu, oper_code, dep_code, make_year, capacity, own_weight, total_weight
    INTO NAME column_name VALUE raw_value
)
SELECT file_year, line_no, column_name, raw_value,
       CASE WHEN raw_value = '.0' THEN ''
            WHEN column_name IN ('capacity', 'own_weight', 'total_weight') THEN translate(raw_value, ',''', '.')
            WHEN regexp_full_match(raw_value, '-?[0-9]+\.0') THEN left(raw_value, -2)
            ELSE raw_value END AS repaired_value
FROM cells
WHERE repaired_value <> raw_value
