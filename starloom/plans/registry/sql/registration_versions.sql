SELECT file_year, line_no, registration.vin, d_reg, version_no
FROM ${dated_registrations} AS registration
JOIN ${vehicle_history} AS history
  ON history.vin = registration.vin AND valid_from <= d_reg AND d_reg < coalesce(valid_to, DATE '9999-12-31')
