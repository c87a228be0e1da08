SELECT file_year, line_no, replace(COLUMNS(* EXCLUDE (file_year, line_no)), '''', '') FROM ${files_with_all_columns}
