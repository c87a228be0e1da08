WITH weighed AS MATERIALIZED (
    SELECT * FROM ${stage_registrations} WHERE own_weight > 0
), fits AS (
    SELECT kind, count(*) AS n, count(DISTINCT own_weight) AS weights,
           regr_slope(ln(total_weight), ln(own_weight)) AS slope,
           regr_intercept(ln(total_weight), ln(own_weight)) AS intercept
    FROM weighed
    WHERE total_weight > 0
    GROUP BY kind
)
SELECT file_year, line_no, weighed.kind, own_weight, coalesce(n, 0) AS fitted_rows,
       if(weights > 1, exp(intercept + slope * ln(own_weight)), NULL) AS estimated_total_weight
FROM weighed LEFT JOIN fits ON fits.kind IS NOT DISTINCT FROM weighed.kind
WHERE total_weight IS NULL
