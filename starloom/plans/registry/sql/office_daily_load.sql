WITH counts AS MATERIALIZED (
    SELECT dep_code, d_reg, count(*) AS n
    FROM ${stage_registrations}
    WHERE dep_code IS NOT NULL AND d_reg BETWEEN DATE '2020-01-01' AND DATE '2022-08-31'
    GROUP BY ALL
), days AS (
    SELECT dep_code, unnest(generate_series(DATE '2020-01-01', DATE '2022-08-31', INTERVAL 1 DAY))::DATE AS d_reg
    FROM (SELECT DISTINCT dep_code FROM counts)
)
SELECT dep_code, d_reg, coalesce(n, 0) AS registrations,
       (sum(coalesce(n, 0)) OVER (PARTITION BY dep_code ORDER BY d_reg ROWS 6 PRECEDING))::BIGINT AS last_7_days,
       (sum(coalesce(n, 0)) OVER (PARTITION BY dep_code ORDER BY d_reg))::BIGINT AS running_total
FROM days LEFT JOIN counts USING (dep_code, d_reg)
