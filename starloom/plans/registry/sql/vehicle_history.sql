WITH days AS (
    SELECT *, to_json([person, reg_addr_koatuu, color, fuel, n_reg_new])::VARCHAR AS state
    FROM ${dated_registrations}
    WHERE length(vin) = 17
    QUALIFY row_number() OVER (PARTITION BY vin, d_reg ORDER BY file_year DESC, line_no DESC) = 1
), starts AS (
    SELECT * FROM days QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY vin ORDER BY d_reg)
)
SELECT vin, (row_number() OVER in_time)::INTEGER AS version_no, person, reg_addr_koatuu, color, fuel, n_reg_new,
       d_reg AS valid_from, lead(d_reg) OVER in_time AS valid_to
FROM starts
WINDOW in_time AS (PARTITION BY vin ORDER BY d_reg)
