WITH staged AS MATERIALIZED ${stage_registrations}, cells AS (
    SELECT file_year AS seen_in, column_name, cell
    FROM staged UNPIVOT INCLUDE NULLS (
        cell FOR column_name IN (person, oper_name, dep, brand, model, color, kind, body, purpose, fuel))
), lines AS (
    SELECT file_year,
           unnest(['person', 'oper_name', 'dep', 'brand', 'model', 'color', 'kind', 'body', 'purpose', 'fuel']) AS column_name
    FROM (VALUES (2021), (2022)) years(file_year)
), counts AS (
    SELECT file_year, column_name, cell, count(*) FILTER (seen_in = file_year - 1) AS earlier,
           count(*) FILTER (seen_in = file_year) AS later
    FROM lines LEFT JOIN cells USING (column_name)
    GROUP BY ALL
), shifts AS (
    SELECT *, later / nullif(sum(later) OVER line, 0) - earlier / nullif(sum(earlier) OVER line, 0) AS shift
    FROM counts
    WINDOW line AS (PARTITION BY file_year, column_name)
)
SELECT file_year, column_name, count(*) FILTER (earlier = 0 AND later > 0) AS new_values,
       count(*) FILTER (earlier > 0 AND later = 0) AS gone_values, sum(abs(shift)) / 2 AS distance
FROM shifts
GROUP BY ALL
