WITH states AS (
    SELECT last_day(m) AS month_end, kind, fuel
    FROM generate_series(DATE '2020-01-01', DATE '2022-08-01', INTERVAL 1 MONTH) months(m)
    JOIN ${dated_registrations} ON d_reg <= last_day(m)
    WHERE length(vin) = 17
    QUALIFY row_number() OVER (PARTITION BY m, vin ORDER BY d_reg DESC, file_year DESC, line_no DESC) = 1
)
SELECT month_end, kind, fuel, count(*) AS vehicles FROM states GROUP BY ALL
