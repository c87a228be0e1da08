SELECT listing_id, date AS night FROM rental_calendar
