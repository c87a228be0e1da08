WITH earlier AS ${best_listings}, later AS ${best_export_listings}
SELECT id, CASE WHEN earlier.id IS NULL THEN 'added' WHEN later.id IS NULL THEN 'removed' ELSE 'changed' END AS change_type,
       earlier.price AS old_price, later.price AS new_price,
       earlier.accommodates AS old_accommodates, later.accommodates AS new_accommodates,
       earlier.room_type AS old_room_type, later.room_type AS new_room_type
FROM earlier FULL JOIN later USING (id)
WHERE change_type <> 'changed' OR old_price IS DISTINCT FROM new_price
   OR old_accommodates IS DISTINCT FROM new_accommodates OR old_room_type IS DISTINCT FROM new_room_type
