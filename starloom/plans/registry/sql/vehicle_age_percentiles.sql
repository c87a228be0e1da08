WITH sorted AS (
    SELECT year(d_reg)::INTEGER AS year, kind, person, count(*) AS registrations,
           list_sort(list(year(d_reg) - make_year)) AS ages
    FROM ${dated_registrations}
    WHERE make_year <= year(d_reg)
    GROUP BY ALL
)
SELECT year, kind, person, registrations, ages[ceil(registrations * 25 / 100)::BIGINT] AS age_p25,
       ages[ceil(registrations * 50 / 100)::BIGINT] AS age_p50, ages[ceil(registrations * 90 / 100)::BIGINT] AS age_p90
FROM sorted
