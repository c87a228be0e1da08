-- The staged hosts with their joining day and, if the dimension leaves them out, the reason.
SELECT *,
       CASE WHEN regexp_full_match(host_since, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') AND host_since NOT LIKE '0000%'
            THEN try_strptime(host_since, '%Y-%m-%d')::DATE END AS joined,
       CASE WHEN host_response_time IS NULL THEN 'no_response_time'
            WHEN host_neighbourhood IS NULL THEN 'no_neighbourhood'
            WHEN joined IS NULL THEN 'no_date'
            WHEN joined NOT BETWEEN DATE '2008-01-01' AND DATE '2016-01-01' THEN 'outside_calendar'
            WHEN length(host_response_time) > 100 OR length(host_neighbourhood) > 100
                 OR length(host_name) > 130 OR length(host_about) > 5000 THEN 'too_long' END AS reason
FROM ${stage_hosts}
