-- Each text of the listings' number columns, with its value or null if it is unreadable.
SELECT id, column_name, raw_value, regexp_matches(column_name, 'price|deposit|fee|people') AS is_money,
       if(is_money, translate(raw_value, '$,', ''), raw_value) AS text,
       CASE WHEN regexp_full_match(text, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
                 AND isfinite(try_cast(text AS DOUBLE))
                 AND (column_name <> 'accommodates' OR abs(try_cast(text AS DOUBLE)) < pow(2, 63))
            THEN try_cast(text AS DOUBLE) END AS number
FROM (UNPIVOT ${listing_cells}
      ON price, weekly_price, monthly_price, security_deposit, cleaning_fee, extra_people,
         accommodates, bathrooms, bedrooms, beds, square_feet, latitude, longitude
      INTO NAME column_name VALUE raw_value)
