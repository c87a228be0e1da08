SELECT grouping(city, property_type, room_type)::INTEGER AS rolled_up, city, property_type, room_type,
       count(*) AS row_count, min(price) AS min_price, avg(price) AS mean_price, median(price) AS median_price,
       max(price) AS max_price
FROM ${stage_listings}
WHERE price IS NOT NULL
GROUP BY CUBE (city, property_type, room_type)
HAVING count(*) > 0
