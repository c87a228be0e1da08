WITH keys AS (
    SELECT 'rental_listings' AS table_name, id::VARCHAR AS key_1, NULL::VARCHAR AS key_2, 1 AS parts FROM rental_listings
    UNION ALL
    SELECT 'rental_hosts', host_id::VARCHAR, NULL, 1 FROM rental_hosts
    UNION ALL
    SELECT 'rental_calendar', listing_id::VARCHAR, if(list_contains(${missing_markers}, date), NULL, date), 2
    FROM rental_calendar
    UNION ALL
    SELECT 'registrations_2021', vin, d_reg, 2 FROM ${registration_cells} WHERE file_year = 2021
)
SELECT table_name, key_1, key_2,
       if(key_1 IS NULL OR (parts = 2 AND key_2 IS NULL), 'null_key', 'duplicate') AS reason, count(*) AS row_count
FROM keys
GROUP BY table_name, key_1, key_2, parts
HAVING count(*) > 1 OR reason = 'null_key'
