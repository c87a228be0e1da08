WITH sizes AS (
    SELECT 'dim_hosts_since' AS table_name, count(*) AS n, count(*) AS distinct_rows FROM ${joining_days}
    UNION ALL SELECT 'dim_property_type', count(*), count(*) FROM ${dim_property_type}
    UNION ALL SELECT 'dim_room_type', count(*), count(*) FROM ${dim_room_type}
    UNION ALL SELECT 'dim_hosts_neighbourhood', count(*), count(*) FROM ${dim_hosts_neighbourhood}
    UNION ALL SELECT 'dim_hosts_response_time', count(*), count(*) FROM ${dim_hosts_response_time}
    UNION ALL SELECT 'dim_apartment', count(*), count(DISTINCT whole_row) FROM ${apartment_rows} whole_row
    UNION ALL SELECT 'dim_hosts', count(*), count(DISTINCT whole_row) FROM ${host_rows} whole_row
    UNION ALL SELECT 'dim_listing_price', count(*), count(DISTINCT whole_row) FROM ${price_rows} whole_row
    UNION ALL SELECT 'dim_location', count(*), count(DISTINCT whole_row) FROM ${position_rows} whole_row
    UNION ALL SELECT 'dim_listings', count(*), count(DISTINCT whole_row) FROM ${position_rows} whole_row
)
SELECT table_name, n AS row_count, nullif(n, 0) AS max_id, distinct_rows FROM sizes
