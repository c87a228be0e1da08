WITH lists AS (
    SELECT DISTINCT id, string_split(amenities[2:-2], ',') AS parts FROM ${stage_listings} WHERE amenities LIKE '{%}'
), parts AS (
    SELECT id, parts, unnest(parts) AS part, generate_subscripts(parts, 1) AS place FROM lists
), cuts AS (
    SELECT *, len(regexp_extract_all(concat('', array_to_string(parts[:place - 1], '')), '"')) % 2 = 0 AS starts_piece
    FROM parts
), pieces AS (
    SELECT *, sum(starts_piece::INTEGER) OVER (PARTITION BY id, parts ORDER BY place) AS piece FROM cuts
), offers AS (
    SELECT DISTINCT id AS listing_id, trim(replace(string_agg(part, ',' ORDER BY place), '"', ''), ' ') AS amenity
    FROM pieces
    GROUP BY id, parts, piece
)
SELECT *, dense_rank() OVER (ORDER BY amenity) AS amenity_id, count(*) OVER (PARTITION BY amenity) AS amenity_listings
FROM offers
WHERE amenity <> ''
