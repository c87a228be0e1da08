WITH steps AS (
    SELECT vin, lag(left(reg_addr_koatuu, 2)) OVER in_time AS from_region, left(reg_addr_koatuu, 2) AS to_region,
           d_reg - lag(d_reg) OVER in_time AS days
    FROM ${dated_registrations}
    WHERE length(vin) = 17 AND regexp_matches(reg_addr_koatuu, '^[0-9]{2}')
    WINDOW in_time AS (PARTITION BY vin ORDER BY d_reg, file_year, line_no)
)
SELECT from_region, to_region, count(*) AS moves, count(DISTINCT vin) AS vehicles, avg(days) AS mean_days
FROM steps
WHERE from_region <> to_region
GROUP BY ALL
