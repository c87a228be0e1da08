SELECT 'dim_property_type' AS table_name, id, property_type AS member FROM ${dim_property_type}
UNION ALL SELECT 'dim_room_type', * FROM ${dim_room_type}
UNION ALL SELECT 'dim_hosts_neighbourhood', * FROM ${dim_hosts_neighbourhood}
UNION ALL SELECT 'dim_hosts_response_time', * FROM ${dim_hosts_response_time}
