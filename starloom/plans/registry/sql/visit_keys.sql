SELECT file_year, line_no, operation_id, customer_id, dep_id, date_id FROM ${keyed_registrations} WHERE date_id IS NOT NULL
