WITH nights AS (
    SELECT listing_id AS id, night, bool_or(unavailable) AS taken FROM ${calendar_nights} GROUP BY ALL
), places AS (
    SELECT id, city, neighbourhood_cleansed
    FROM ${stage_listings}
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY city, neighbourhood_cleansed) = 1
)
SELECT city, neighbourhood_cleansed, date_trunc('month', night)::DATE AS month_start, count(DISTINCT id) AS listings,
       count(*) AS nights, count(*) FILTER (taken) AS unavailable_nights, avg(taken::INTEGER) AS occupancy
FROM nights JOIN places USING (id)
GROUP BY ALL
