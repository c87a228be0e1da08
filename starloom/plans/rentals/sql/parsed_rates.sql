SELECT host_id, try_cast(regexp_extract(replace(COLUMNS('_rate$'), '%', ''),
                                        '^ *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *$') AS DOUBLE)
FROM rental_hosts
