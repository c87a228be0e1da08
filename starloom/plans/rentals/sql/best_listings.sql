SELECT id,
       CASE WHEN regexp_full_match(last_scraped, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') AND last_scraped NOT LIKE '0000%'
            THEN try_strptime(last_scraped, '%Y-%m-%d')::DATE END AS scraped,
       price, accommodates, room_type
FROM ${stage_listings}
QUALIFY row_number() OVER (PARTITION BY id ORDER BY scraped DESC, price DESC, accommodates DESC, room_type DESC) = 1
