WITH nights AS MATERIALIZED (
    SELECT DISTINCT listing_id, night FROM ${calendar_nights} WHERE unavailable
), firsts AS (
    SELECT a.* FROM nights a ANTI JOIN nights b ON a.listing_id = b.listing_id AND b.night = a.night - 1
), lasts AS (
    SELECT a.* FROM nights a ANTI JOIN nights b ON a.listing_id = b.listing_id AND b.night = a.night + 1
)
SELECT firsts.listing_id, firsts.night AS first_night, min(lasts.night) AS last_night,
       (min(lasts.night) - firsts.night + 1)::INTEGER AS nights
FROM firsts JOIN lasts ON firsts.listing_id = lasts.listing_id AND firsts.night <= lasts.night
GROUP BY firsts.listing_id, firsts.night
