WITH nights AS (
    SELECT listing_id AS id, night, max(try_cast(translate(price, '$,', '') AS DOUBLE)) AS asked
    FROM ${calendar_nights}
    WHERE regexp_full_match(translate(price, '$,', ''), ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
    GROUP BY ALL
), listings AS (
    SELECT id, city, price
    FROM ${stage_listings}
    WHERE price > 0
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY price DESC, city NULLS LAST) = 1
)
SELECT city, date_trunc('month', night)::DATE AS month_start, count(*) AS nights, sum(asked) / sum(price) AS premium
FROM nights JOIN listings USING (id)
WHERE asked > 0
GROUP BY ALL
