WITH RECURSIVE models AS MATERIALIZED (
    SELECT brand, model, count(*) AS registrations, string_split(model, '') AS letters
    FROM ${stage_registrations}
    WHERE brand IS NOT NULL AND model IS NOT NULL
    GROUP BY brand, model
), shortened AS (
    SELECT brand, model, place, letters[:place - 1] || letters[place + 1:] AS rest
    FROM (SELECT *, unnest(generate_series(1, len(letters))) AS place FROM models WHERE len(letters) >= 5)
), edits AS (
    SELECT brand, a.model AS one, b.model AS other FROM shortened a JOIN shortened b USING (brand, place, rest)
    UNION
    SELECT a.brand, a.model, b.model FROM shortened a JOIN models b ON a.brand = b.brand AND rest = letters
    WHERE len(letters) >= 5
), links AS MATERIALIZED (
    SELECT * FROM edits UNION SELECT brand, other, one FROM edits
), reach(brand, model, member) AS (
    SELECT brand, model, model FROM models
    UNION
    SELECT reach.brand, model, other FROM reach JOIN links ON reach.brand = links.brand AND member = one
)
SELECT own.brand, own.model, own.registrations,
       first(member ORDER BY peer.registrations DESC, member) AS usual_model, count(*) AS group_size
FROM models own
JOIN reach ON reach.brand = own.brand AND reach.model = own.model
JOIN models peer ON peer.brand = own.brand AND peer.model = member
GROUP BY ALL
