SELECT DISTINCT car_purpose_id AS id, purpose FROM ${keyed_registrations}
