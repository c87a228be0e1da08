WITH staged AS MATERIALIZED ${stage_registrations}
SELECT needy.file_year, needy.line_no, count(DISTINCT donor.vin) AS candidates,
       if(count(DISTINCT donor.vin) = 1, min(donor.vin), NULL) AS filled_vin
FROM staged needy
LEFT JOIN staged donor
       ON length(donor.vin) = 17 AND nullif(donor.n_reg_new, '') = needy.n_reg_new AND donor.make_year = needy.make_year
      AND nullif(donor.brand, '') = needy.brand AND nullif(donor.model, '') = needy.model
WHERE needy.vin IS NULL
GROUP BY needy.file_year, needy.line_no
