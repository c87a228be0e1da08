SELECT DISTINCT dep_id AS id, dep_code, dep FROM ${keyed_registrations}
