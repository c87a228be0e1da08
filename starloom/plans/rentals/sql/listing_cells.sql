-- The raw listings with missing values as null.
SELECT id, host_id,
       CASE WHEN NOT list_contains(markers, COLUMNS(* EXCLUDE (id, host_id, markers)))
            THEN COLUMNS(* EXCLUDE (id, host_id, markers)) END
FROM (SELECT *, ${missing_markers} AS markers FROM rental_listings)
