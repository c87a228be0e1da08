SELECT host_id, if(COLUMNS('superhost|profile_pic|identity_verified') = 't', 1, 0) FROM rental_hosts
