WITH places AS (
    SELECT file_year, line_no, row_number() OVER (PARTITION BY file_year ORDER BY line_no) AS place
    FROM ${files_with_all_columns}
)
SELECT row_limit, staged.*
FROM ${stage_registrations} staged
JOIN places USING (file_year, line_no)
JOIN (VALUES (4755), (2000000)) limits(row_limit) ON place <= row_limit // 10 * 10
