-- Each text of the hosts' number columns, with its value or null if it is unreadable.
SELECT host_id, column_name, raw_value,
       if(column_name LIKE '%rate', replace(raw_value, '%', ''), raw_value) AS text,
       CASE WHEN regexp_full_match(text, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
                 AND isfinite(try_cast(text AS DOUBLE))
            THEN try_cast(text AS DOUBLE) END AS number
FROM (UNPIVOT ${hosts_as_csv} ON COLUMNS('_(rate|count)$') INTO NAME column_name VALUE raw_value)
