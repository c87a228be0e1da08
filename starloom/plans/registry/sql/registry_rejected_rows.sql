SELECT file_year, line_no, column_name, reason, raw_value FROM ${converted_cells} WHERE reason IS NOT NULL
