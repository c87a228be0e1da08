SELECT listings.id AS listing_id, room_type, room.id AS room_type_id
FROM ${stage_listings} listings JOIN ${dim_room_type} room USING (room_type)
