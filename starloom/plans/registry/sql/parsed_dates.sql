SELECT file_year, line_no, d_reg, day
FROM ${files_with_all_columns}
LEFT JOIN (SELECT * FROM ${converted_cells} WHERE column_name = 'd_reg' AND text = raw_value) USING (file_year, line_no)
