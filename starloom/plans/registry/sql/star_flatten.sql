SELECT * EXCLUDE (file_year, line_no) FROM ${dated_registrations}
