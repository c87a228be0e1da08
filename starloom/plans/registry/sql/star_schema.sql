WITH dated AS MATERIALIZED ${dated_registrations}
SELECT table_name, count(DISTINCT id) AS row_count, max(id) AS max_id,
       count(DISTINCT id) FILTER (date_id IS NOT NULL) AS used_members
FROM ${lookup_names} LEFT JOIN ${member_uses} USING (table_name)
GROUP BY table_name
UNION ALL SELECT 'dim_date', 10593, 10593, count(DISTINCT d_reg) FROM dated
UNION ALL SELECT 'fact_registrations', count(*), NULL, NULL FROM dated
