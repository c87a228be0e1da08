SELECT DISTINCT car_fuel_id AS id, fuel FROM ${keyed_registrations}
