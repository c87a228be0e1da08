WITH rental_listings AS (SELECT * FROM rental_export)
SELECT * FROM ${best_listings}
