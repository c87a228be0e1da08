SELECT 'dim_apartment' AS table_name, id AS source_id, reason FROM ${screened_listings} WHERE reason IS NOT NULL
UNION ALL
SELECT 'dim_hosts', host_id, reason FROM ${screened_hosts} WHERE reason IS NOT NULL
