SELECT DISTINCT property_type FROM ${stage_listings} WHERE property_type IS NOT NULL
