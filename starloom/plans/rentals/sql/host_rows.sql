-- The hosts dimension without its id, which may go to any row.
SELECT host_name, joined - DATE '2007-12-31' AS host_since_id, response.id AS host_response_time_id,
       place.id AS host_neighbourhood_id, host_about, host_response_rate, host_acceptance_rate,
       host_is_superhost = 1 AS host_is_superhost, host_has_profile_pic = 1 AS host_has_profile_pic,
       host_identity_verified = 1 AS host_identity_verified
FROM ${screened_hosts}
JOIN ${dim_hosts_response_time} response USING (host_response_time)
JOIN ${dim_hosts_neighbourhood} place USING (host_neighbourhood)
WHERE reason IS NULL
