SELECT file_year, line_no, day(d_reg)::INTEGER AS day, month(d_reg)::INTEGER AS month, year(d_reg)::INTEGER AS year
FROM ${stage_registrations}
