SELECT 2021 AS file_year, * FROM registrations_2021
UNION ALL BY NAME
SELECT 2022 AS file_year, * FROM registrations_2022
UNION ALL BY NAME
SELECT 2020 AS file_year, * FROM registrations_2020
