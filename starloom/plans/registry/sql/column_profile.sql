WITH counts AS (
    SELECT file_year, column_name, cell, count(*) AS n
    FROM ${registration_cells} UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (file_year, line_no))))
    GROUP BY ALL
), file_columns AS (
    SELECT 2020 AS file_year, column_name FROM (DESCRIBE registrations_2020)
    UNION ALL SELECT 2021, column_name FROM (DESCRIBE registrations_2021)
    UNION ALL SELECT 2022, column_name FROM (DESCRIBE registrations_2022)
)
SELECT file_year, column_name, coalesce(sum(n), 0)::BIGINT AS row_count,
       coalesce(sum(n) FILTER (cell IS NULL), 0)::BIGINT AS missing_cells, count(cell) AS distinct_values,
       min(length(cell))::INTEGER AS min_length, max(length(cell))::INTEGER AS max_length,
       first(cell ORDER BY n DESC, cell) FILTER (cell IS NOT NULL) AS top_value,
       max(n) FILTER (cell IS NOT NULL) AS top_count
FROM file_columns LEFT JOIN counts USING (file_year, column_name)
WHERE column_name <> 'line_no'
GROUP BY ALL
