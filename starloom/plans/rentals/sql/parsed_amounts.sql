SELECT id, try_cast(regexp_extract(translate(COLUMNS('price|security_deposit|cleaning_fee|extra_people'), '$,', ''),
                                   '^ *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *$') AS DOUBLE)
FROM rental_listings
