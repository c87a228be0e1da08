SELECT file_year, line_no, person, reg_addr_koatuu, customer_id FROM ${keyed_registrations}
