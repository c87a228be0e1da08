SELECT 'rental_calendar' AS child_table, 'rental_listings' AS parent_table, listing_id AS orphan_key, count(*) AS child_rows
FROM rental_calendar ANTI JOIN rental_listings ON id = listing_id GROUP BY listing_id
UNION ALL
SELECT 'rental_calendar', 'rental_export', listing_id, count(*)
FROM rental_calendar ANTI JOIN rental_export ON id = listing_id GROUP BY listing_id
UNION ALL
SELECT 'rental_listings', 'rental_hosts', host_id, count(*)
FROM rental_listings ANTI JOIN rental_hosts USING (host_id) GROUP BY host_id
UNION ALL
SELECT 'rental_export', 'rental_hosts', host_id, count(*)
FROM rental_export ANTI JOIN rental_hosts USING (host_id) GROUP BY host_id
