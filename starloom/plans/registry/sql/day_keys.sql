SELECT file_year, line_no, d_reg, id AS date_id
FROM ${stage_registrations} JOIN ${registry_days} ON year(d_reg) = year AND month(d_reg) = month AND day(d_reg) = day
