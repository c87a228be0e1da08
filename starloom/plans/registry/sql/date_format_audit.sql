WITH dates AS (
    SELECT file_year, d_reg,
           CASE WHEN regexp_full_match(d_reg, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') AND d_reg NOT LIKE '0000%'
                THEN try_strptime(d_reg, '%Y-%m-%d')
                WHEN regexp_full_match(d_reg, '[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}') AND d_reg NOT LIKE '%0000'
                THEN try_strptime(d_reg, '%d.%m.%Y') END::DATE AS d
    FROM ${registration_cells}
)
SELECT file_year,
       CASE WHEN d_reg IS NULL THEN 'missing' WHEN d IS NULL THEN 'unreadable' WHEN d_reg LIKE '%-%' THEN 'iso'
            WHEN day(d) <= 12 AND day(d) <> month(d) THEN 'ambiguous' ELSE 'dotted' END AS date_form,
       count(*) AS row_count, min(d)::VARCHAR AS first_day, max(d)::VARCHAR AS last_day
FROM dates
GROUP BY ALL
