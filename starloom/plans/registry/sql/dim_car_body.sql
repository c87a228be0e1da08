SELECT DISTINCT car_body_id AS id, body FROM ${keyed_registrations}
