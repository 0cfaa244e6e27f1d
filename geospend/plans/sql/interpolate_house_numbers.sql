-- uses: geocode_addresses, usable_points
WITH houses AS (
    SELECT *, split_part(address, ' ', 1)::BIGINT AS number, number % 2 AS parity,
        regexp_replace(address, '^[0-9]+ ', '') AS rest
    FROM (
        SELECT address, city, state, zip FROM geocode_addresses WHERE match = 'No_Match'
        UNION ALL BY NAME FROM usable_points
    )
    WHERE regexp_matches(address, '^[0-9]{1,9} ') AND '' NOT IN (city, state, zip)
), neighbours AS (
    SELECT a.address, city, state, zip, a.number,
        first(p ORDER BY p.number DESC, p.point_id) FILTER (p.number < a.number) AS low,
        first(p ORDER BY p.number, p.point_id) FILTER (p.number > a.number) AS high
    FROM houses a JOIN houses p USING (rest, city, state, zip, parity)
    WHERE a.point_id IS NULL AND p.point_id IS NOT NULL
    GROUP BY ALL
)
SELECT address, city, state, zip, low.number AS low_number, high.number AS high_number,
    low.lat + (high.lat - low.lat) * (number - low.number) / (high.number - low.number) AS lat,
    low.lon + (high.lon - low.lon) * (number - low.number) / (high.number - low.number) AS lon
FROM neighbours
WHERE low IS NOT NULL AND high IS NOT NULL
