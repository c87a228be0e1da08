WITH counts AS (
    SELECT year(d_reg)::INTEGER AS year, left(reg_addr_koatuu, 2) AS region, brand, model, count(*) AS registrations
    FROM ${dated_registrations}
    WHERE brand <> '' AND model <> '' AND regexp_matches(reg_addr_koatuu, '^[0-9]{2}')
    GROUP BY ALL
)
SELECT year, region, (row_number() OVER (area ORDER BY registrations DESC, brand, model))::INTEGER AS place,
       brand, model, registrations, registrations / sum(registrations) OVER area AS share
FROM counts
WINDOW area AS (PARTITION BY year, region)
QUALIFY place <= 5
