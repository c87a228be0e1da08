SELECT listing_id, date, price, try_strptime(date, '%Y-%m-%d')::DATE AS night,
       available IS DISTINCT FROM 't' AS unavailable
FROM rental_calendar
WHERE regexp_full_match(date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') AND year(night) > 0
