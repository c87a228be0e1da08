SELECT DISTINCT customer_id AS id, person, reg_addr_koatuu FROM ${keyed_registrations}
