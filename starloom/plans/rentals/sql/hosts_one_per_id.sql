WITH variants AS (
    SELECT host_id, host_name, host_since, host_neighbourhood, host_response_time, host_response_rate,
           host_is_superhost, count(*) AS n
    FROM ${stage_hosts}
    GROUP BY ALL
)
SELECT * EXCLUDE (n), (sum(n) OVER host)::BIGINT AS staged_rows, count(*) OVER host AS variants, n AS agreeing_rows
FROM variants
WINDOW host AS (PARTITION BY host_id)
QUALIFY row_number() OVER (host ORDER BY n DESC, host_name, host_since, host_neighbourhood, host_response_time,
                                         host_response_rate, host_is_superhost) = 1
