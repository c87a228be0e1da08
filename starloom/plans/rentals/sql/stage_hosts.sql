WITH unreadable AS (
    SELECT coalesce(list(raw_value) FILTER (column_name LIKE '%rate'), []) AS rates,
           coalesce(list(raw_value) FILTER (column_name LIKE '%count'), []) AS counts
    FROM ${host_numbers}
    WHERE number IS NULL
)
SELECT * REPLACE (
    try_cast(replace(host_response_rate, '%', '') AS DOUBLE) AS host_response_rate,
    try_cast(replace(host_acceptance_rate, '%', '') AS DOUBLE) AS host_acceptance_rate,
    try_cast(host_listings_count AS DOUBLE) AS host_listings_count,
    try_cast(host_total_listings_count AS DOUBLE) AS host_total_listings_count,
    if(host_is_superhost = 't', 1, 0) AS host_is_superhost,
    if(host_has_profile_pic = 't', 1, 0) AS host_has_profile_pic,
    if(host_identity_verified = 't', 1, 0) AS host_identity_verified)
FROM ${hosts_as_csv}
WHERE NOT list_has_any([host_response_rate, host_acceptance_rate], (SELECT rates FROM unreadable))
  AND NOT list_has_any([host_listings_count, host_total_listings_count], (SELECT counts FROM unreadable))
