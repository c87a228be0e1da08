SELECT id, property_type, room_type FROM ${stage_listings} WHERE property_type IS NOT NULL AND room_type IS NOT NULL
