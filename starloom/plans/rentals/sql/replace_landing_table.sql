SELECT * FROM rental_hosts
