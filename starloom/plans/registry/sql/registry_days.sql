SELECT row_number() OVER (ORDER BY d) AS id, day(d)::INTEGER AS day, month(d)::INTEGER AS month, year(d)::INTEGER AS year
FROM generate_series(DATE '2012-01-01', DATE '2040-12-31', INTERVAL 1 DAY) days(d)
