WITH listings AS MATERIALIZED (
    SELECT id, price, room_type, radians(latitude) AS lat, radians(longitude) AS lon
    FROM ${stage_listings}
    WHERE price IS NOT NULL AND room_type IS NOT NULL AND abs(latitude) <= 90 AND abs(longitude) <= 180
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY price, room_type, latitude, longitude) = 1
)
SELECT a.id, a.price, count(b.id) AS comparables, avg(b.price) AS mean_nearby_price
FROM listings a
LEFT JOIN listings b
       ON a.room_type = b.room_type AND a.id <> b.id
      AND pow(sin((a.lat - b.lat) / 2), 2) + cos(a.lat) * cos(b.lat) * pow(sin((a.lon - b.lon) / 2), 2)
          <= pow(sin(500 / 6371000 / 2), 2)
GROUP BY ALL
