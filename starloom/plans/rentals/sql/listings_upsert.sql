WITH earlier AS ${best_listings}, later AS ${best_export_listings}, merged AS (
    SELECT id,
           CASE WHEN earlier.id IS NULL THEN 'inserted' WHEN later.id IS NULL THEN 'untouched'
                WHEN coalesce(later.scraped, DATE '-infinity') < earlier.scraped THEN 'stale'
                ELSE 'replaced' END AS outcome,
           if(outcome IN ('inserted', 'replaced'), later, earlier) AS kept
    FROM earlier FULL JOIN later USING (id)
)
SELECT id, kept.scraped AS last_scraped, kept.price, kept.accommodates, kept.room_type, outcome FROM merged
