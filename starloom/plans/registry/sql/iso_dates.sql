SELECT file_year, line_no, strftime(d_reg, '%Y-%m-%d') AS d_reg FROM ${stage_registrations}
