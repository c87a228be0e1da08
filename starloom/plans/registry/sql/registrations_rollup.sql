SELECT (3 - grouping(year) - grouping(month) - grouping(kind))::INTEGER AS depth, year, month, kind,
       count(*) AS registrations, count(DISTINCT vin) FILTER (length(vin) = 17) AS vehicles
FROM (SELECT year(d_reg)::INTEGER AS year, month(d_reg)::INTEGER AS month, kind, vin FROM ${dated_registrations})
GROUP BY ROLLUP (year, month, kind)
