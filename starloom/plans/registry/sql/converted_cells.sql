-- One row per raw cell that isn't missing, with its value and, if staging cannot take it, the reason.
WITH cleaned AS (
    SELECT *, replace(replace(if(raw_value = '.0', '', raw_value), '''', ''), ',', '.') AS text
    FROM (UNPIVOT ${registration_cells} ON COLUMNS(* EXCLUDE (file_year, line_no)) INTO NAME column_name VALUE raw_value)
), converted AS (
    SELECT *,
           CASE WHEN regexp_full_match(text, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
                     AND isfinite(try_cast(text AS DOUBLE))
                THEN try_cast(text AS DOUBLE) END AS number,
           CASE WHEN regexp_full_match(text, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') AND text NOT LIKE '0000%'
                THEN try_strptime(text, '%Y-%m-%d')
                WHEN regexp_full_match(text, '[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}') AND text NOT LIKE '%0000'
                THEN try_strptime(text, '%d.%m.%Y') END::DATE AS day
    FROM cleaned
)
SELECT *,
       CASE WHEN text = '' THEN NULL
            WHEN column_name = 'd_reg' THEN if(day IS NULL, 'bad_date', NULL)
            WHEN column_name IN ('capacity', 'own_weight', 'total_weight') THEN if(number IS NULL, 'bad_number', NULL)
            WHEN column_name IN ('dep_code', 'make_year')
            THEN if(trunc(number) BETWEEN -2147483648 AND 2147483647, NULL, 'bad_number')
            WHEN length(text) > CASE WHEN column_name = 'person' THEN 1
                                     WHEN column_name = 'oper_code' THEN 3
                                     WHEN column_name = 'n_reg_new' THEN 16
                                     WHEN column_name = 'reg_addr_koatuu' THEN 30
                                     WHEN column_name = 'oper_name' THEN 200
                                     WHEN column_name IN ('dep', 'brand', 'model') THEN 300
                                     ELSE 50 END
            THEN 'too_long' END AS reason
FROM converted
