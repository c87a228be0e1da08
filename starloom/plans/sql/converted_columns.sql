-- What converting each column gives, apart from which unreadable text a failure names.
WITH cells AS (
    SELECT 'rental_listings' AS table_name, * FROM (
        SELECT COLUMNS('price|security_deposit|cleaning_fee|extra_people|first_review') FROM rental_listings
    ) UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN (COLUMNS(*)))
    UNION ALL BY NAME
    SELECT 'rental_hosts' AS table_name, * FROM (SELECT COLUMNS('_rate$') FROM rental_hosts)
    UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN (COLUMNS(*)))
    UNION ALL BY NAME
    SELECT 'registrations_' || file_year AS table_name, 'd_reg' AS column_name, d_reg AS raw_value
    FROM ${files_with_all_columns}
), converted AS (
    SELECT table_name, column_name,
           if(list_contains(markers, raw_value), NULL, raw_value) AS text,
           translate(text, if(table_name = 'rental_hosts', '%', '$,'), '') AS bare,
           CASE WHEN column_name NOT IN ('d_reg', 'first_review')
                THEN if(regexp_full_match(bare, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
                        AND isfinite(try_cast(bare AS DOUBLE)), try_cast(bare AS DOUBLE), NULL)
                WHEN text LIKE '%0000%' THEN NULL
                WHEN regexp_full_match(text, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                THEN try_strptime(text, '%Y-%m-%d')::DATE - DATE '1970-01-01'
                WHEN column_name = 'd_reg' AND regexp_full_match(text, '[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}')
                THEN try_strptime(text, ['%m.%d.%Y', '%d.%m.%Y'])::DATE - DATE '1970-01-01' END AS value
    FROM (SELECT *, ${missing_markers} AS markers FROM cells)
)
SELECT table_name, column_name, count(value) AS readable_cells, count(text) - count(value) AS unreadable_cells,
       coalesce(sum(value), 0) AS checksum, unreadable_cells > 0 AS stopped, if(stopped, 0, count(*)) AS stored_rows
FROM converted
GROUP BY table_name, column_name
