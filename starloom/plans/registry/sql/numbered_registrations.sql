SELECT row_number() OVER (ORDER BY dep_code NULLS FIRST, d_reg NULLS FIRST, file_year, line_no) AS id,
       file_year, line_no, dep_code, d_reg
FROM ${stage_registrations}
