SELECT 'dim_date' AS table_name, * FROM ${dim_date}
UNION ALL
SELECT 'dim_hosts_since', * FROM ${dim_hosts_since}
