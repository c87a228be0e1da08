WITH unreadable AS (
    SELECT coalesce(list(raw_value) FILTER (is_money), []) AS amounts,
           coalesce(list(raw_value) FILTER (NOT is_money AND column_name <> 'accommodates'), []) AS numbers,
           coalesce(list(raw_value) FILTER (column_name = 'accommodates'), []) AS guests
    FROM ${listing_numbers}
    WHERE number IS NULL
)
SELECT * REPLACE (
    try_cast(translate(price, '$,', '') AS DOUBLE) AS price,
    try_cast(translate(weekly_price, '$,', '') AS DOUBLE) AS weekly_price,
    try_cast(translate(monthly_price, '$,', '') AS DOUBLE) AS monthly_price,
    try_cast(translate(security_deposit, '$,', '') AS DOUBLE) AS security_deposit,
    try_cast(translate(cleaning_fee, '$,', '') AS DOUBLE) AS cleaning_fee,
    try_cast(translate(extra_people, '$,', '') AS DOUBLE) AS extra_people,
    try_cast(trunc(try_cast(accommodates AS DOUBLE)) AS BIGINT) AS accommodates,
    try_cast(bathrooms AS DOUBLE) AS bathrooms,
    try_cast(bedrooms AS DOUBLE) AS bedrooms,
    try_cast(beds AS DOUBLE) AS beds,
    try_cast(square_feet AS DOUBLE) AS square_feet,
    try_cast(latitude AS DOUBLE) AS latitude,
    try_cast(longitude AS DOUBLE) AS longitude)
FROM ${listing_cells}
WHERE NOT list_has_any([price, weekly_price, monthly_price, security_deposit, cleaning_fee, extra_people],
                       (SELECT amounts FROM unreadable))
  AND NOT list_has_any([bathrooms, bedrooms, beds, square_feet, latitude, longitude], (SELECT numbers FROM unreadable))
  AND NOT list_has_any([accommodates], (SELECT guests FROM unreadable))
