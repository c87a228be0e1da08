SELECT 'dim_property_type' AS table_name, count(*) AS row_count, max(id) AS max_id FROM ${dim_property_type}
UNION ALL SELECT 'dim_room_type', count(*), max(id) FROM ${dim_room_type}
UNION ALL SELECT 'dim_apartment', count(*), nullif(count(*), 0) FROM ${apartment_rows}
