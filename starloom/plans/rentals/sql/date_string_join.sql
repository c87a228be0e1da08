SELECT host_id, host_since, id AS host_since_id, concat_ws('-', year, month, day) AS date_key,
       host_since = date_key AS text_match
FROM ${screened_hosts} JOIN ${joining_days} ON joined = make_date(year, month, day)
