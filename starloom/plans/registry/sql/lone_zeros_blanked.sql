SELECT file_year, line_no, regexp_replace(COLUMNS(* EXCLUDE (file_year, line_no)), '^\.0$', '')
FROM ${files_with_all_columns}
