WITH listings AS (
    SELECT host_id, id, max(price) AS price FROM ${stage_listings} GROUP BY ALL
), nights AS (
    SELECT listing_id AS id, count(DISTINCT night) AS n FROM ${calendar_nights} WHERE unavailable GROUP BY ALL
), hosts AS (
    SELECT host_id, bool_or(host_is_superhost = 1) AS is_superhost FROM ${stage_hosts} GROUP BY ALL
)
SELECT host_id, count(*) AS listings, coalesce(sum(n), 0)::BIGINT AS unavailable_nights,
       coalesce(sum(price * n), 0) AS list_value, is_superhost
FROM listings LEFT JOIN nights USING (id) LEFT JOIN hosts USING (host_id)
GROUP BY ALL
