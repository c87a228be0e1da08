SELECT * EXCLUDE (host_url, host_thumbnail_url, host_picture_url, host_acceptance_rate) FROM ${stage_hosts}
