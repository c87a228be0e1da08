-- The raw rows with missing values as null.
SELECT file_year, line_no,
       CASE WHEN NOT list_contains(markers, COLUMNS(* EXCLUDE (file_year, line_no, markers)))
            THEN COLUMNS(* EXCLUDE (file_year, line_no, markers)) END
FROM (SELECT *, ${missing_markers} AS markers FROM ${files_with_all_columns})
