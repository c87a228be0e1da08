SELECT 'rental_hosts' AS table_name, host_id AS source_id, column_name, raw_value FROM ${host_numbers} WHERE number IS NULL
UNION ALL
SELECT 'rental_listings', id, column_name, raw_value FROM ${listing_numbers} WHERE number IS NULL
