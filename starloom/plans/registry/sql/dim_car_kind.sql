SELECT DISTINCT car_kind_id AS id, kind FROM ${keyed_registrations}
