-- The staged listings with, if the apartment dimension leaves them out, the reason.
SELECT *,
       CASE WHEN property_type IS NULL THEN 'no_property_type'
            WHEN room_type IS NULL THEN 'no_room_type'
            WHEN length(property_type) > 30 OR length(room_type) > 30 THEN 'too_long'
            WHEN trunc(greatest(accommodates, bathrooms, bedrooms, beds)) > 2147483647
                 OR trunc(least(accommodates, bathrooms, bedrooms, beds)) < -2147483648 THEN 'size_overflow' END AS reason
FROM ${stage_listings}
