WITH sizes AS (
    SELECT id, trunc(COLUMNS('^(accommodates|bathrooms|bedrooms|beds)$')) FROM ${stage_listings}
)
SELECT id, COLUMNS(* EXCLUDE (id))::INTEGER
FROM sizes
WHERE coalesce(COLUMNS(* EXCLUDE (id)), 0) BETWEEN -2147483648 AND 2147483647
