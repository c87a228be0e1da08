-- The raw hosts with missing values as null.
SELECT host_id,
       CASE WHEN NOT list_contains(markers, COLUMNS(* EXCLUDE (host_id, markers)))
            THEN COLUMNS(* EXCLUDE (host_id, markers)) END
FROM (SELECT *, ${missing_markers} AS markers FROM rental_hosts)
