WITH members AS (
    SELECT brand, model, count(*) OVER alike AS spellings, (sum(n) OVER alike)::BIGINT AS registrations
    FROM (SELECT brand, model, count(*) AS n FROM ${stage_registrations} GROUP BY ALL)
    WINDOW alike AS (PARTITION BY rtrim(lower(brand), ' '), rtrim(lower(model), ' '))
    QUALIFY row_number() OVER (alike ORDER BY brand, model) = 1
)
SELECT row_number() OVER (ORDER BY brand NULLS FIRST, model NULLS FIRST) AS id, * FROM members
