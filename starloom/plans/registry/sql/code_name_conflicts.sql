WITH staged AS MATERIALIZED ${stage_registrations}, named AS (
    SELECT 'dim_operation' AS table_name, oper_code AS code, oper_name AS name, d_reg FROM staged
    UNION ALL
    SELECT 'dim_department', dep_code::VARCHAR, dep, d_reg FROM staged
)
SELECT table_name, code, name, count(*) AS row_count, min(d_reg) AS first_day, max(d_reg) AS last_day,
       row_number() OVER (PARTITION BY table_name, code ORDER BY count(*) DESC, name) = 1 AS is_usual
FROM named
WHERE code IS NOT NULL AND name IS NOT NULL
GROUP BY table_name, code, name
QUALIFY count(*) OVER (PARTITION BY table_name, code) > 1
