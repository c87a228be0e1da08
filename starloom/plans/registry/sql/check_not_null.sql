WITH gaps AS (
    SELECT file_year, line_no,
           concat_ws(',', if(person IS NULL, 'person', NULL), if(oper_code IS NULL, 'oper_code', NULL),
                     if(d_reg IS NULL, 'd_reg', NULL), if(dep_code IS NULL, 'dep_code', NULL),
                     if(brand IS NULL, 'brand', NULL), if(model IS NULL, 'model', NULL)) AS null_columns
    FROM ${stage_registrations}
)
SELECT *, len(string_split(null_columns, ','))::INTEGER AS null_count FROM gaps WHERE null_columns <> ''
