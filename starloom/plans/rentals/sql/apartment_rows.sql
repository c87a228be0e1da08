-- The apartment dimension without its id, which may go to any row.
SELECT property.id AS property_type_id, room.id AS room_type_id, accommodates::INTEGER AS accommodates,
       trunc(bathrooms)::INTEGER AS bathrooms, trunc(bedrooms)::INTEGER AS bedrooms, trunc(beds)::INTEGER AS beds,
       square_feet
FROM ${screened_listings}
JOIN ${dim_property_type} property USING (property_type)
JOIN ${dim_room_type} room USING (room_type)
WHERE reason IS NULL
