SELECT * FROM rental_calendar WHERE available IS DISTINCT FROM 't'
