SELECT COLUMNS('^host_') FROM rental_export
