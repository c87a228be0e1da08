SELECT file_year, count(raw.line_no) AS input_rows, count(raw.line_no) - count(staged.line_no) AS rejected_rows,
       count(staged.line_no) - count(staged.d_reg) AS undated_rows,
       count(*) FILTER (year(staged.d_reg) < 2012) AS before_calendar,
       count(*) FILTER (year(staged.d_reg) > 2040) AS after_calendar,
       count(*) FILTER (year(staged.d_reg) BETWEEN 2012 AND 2040) AS fact_rows,
       count(*) FILTER (year(staged.d_reg) BETWEEN 2012 AND file_year - 1) AS late_rows
FROM (VALUES (2020), (2021), (2022)) years(file_year)
LEFT JOIN ${files_with_all_columns} raw USING (file_year)
LEFT JOIN ${stage_registrations} staged USING (file_year, line_no)
GROUP BY file_year
