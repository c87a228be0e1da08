SELECT DISTINCT car_brand_id AS id, brand, model FROM ${keyed_registrations}
