SELECT DISTINCT car_color_id AS id, color FROM ${keyed_registrations}
