WITH cells(table_name, source_id, column_name, max_length, cell) AS (
    SELECT 'rental_listings', id, 'property_type', 30, property_type FROM rental_listings
    UNION ALL SELECT 'rental_listings', id, 'room_type', 30, room_type FROM rental_listings
    UNION ALL SELECT 'rental_hosts', host_id, 'host_name', 130, host_name FROM rental_hosts
    UNION ALL SELECT 'rental_hosts', host_id, 'host_about', 5000, host_about FROM rental_hosts
    UNION ALL SELECT 'rental_hosts', host_id, 'host_neighbourhood', 100, host_neighbourhood FROM rental_hosts
    UNION ALL SELECT 'rental_hosts', host_id, 'host_response_time', 100, host_response_time FROM rental_hosts
)
SELECT * EXCLUDE (cell), length(cell)::INTEGER AS actual_length FROM cells WHERE length(cell) > max_length
