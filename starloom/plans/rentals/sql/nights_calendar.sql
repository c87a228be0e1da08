SELECT row_number() OVER (ORDER BY d) AS id, day(d)::INTEGER AS day, month(d)::INTEGER AS month, year(d)::INTEGER AS year
FROM (SELECT unnest(generate_series(min(night), max(night), INTERVAL 1 DAY)) AS d FROM ${calendar_nights})
