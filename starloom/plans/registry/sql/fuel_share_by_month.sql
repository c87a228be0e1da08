WITH counts AS MATERIALIZED (
    SELECT year(d_reg)::INTEGER AS year, month(d_reg)::INTEGER AS month, fuel, count(*) AS registrations
    FROM ${dated_registrations}
    GROUP BY ALL
)
SELECT later.*, later.registrations / sum(later.registrations) OVER (PARTITION BY later.year, later.month) AS share,
       coalesce(earlier.registrations, 0) AS year_before, later.registrations / earlier.registrations AS growth
FROM counts later
LEFT JOIN counts earlier
       ON earlier.year = later.year - 1 AND earlier.month = later.month AND earlier.fuel IS NOT DISTINCT FROM later.fuel
