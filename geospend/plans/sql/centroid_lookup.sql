-- One point per county and ZIP area key.
-- uses: county_tokens
WITH entries AS (
    SELECT 'county' AS kind, upper(trim(usps, E' \t\n\r' || chr(160))) || '|' || token AS lookup_key,
        name, geoid, intptlat, intptlong
    FROM county_gazetteer JOIN county_tokens ON county = name
    UNION ALL
    SELECT 'zcta', geoid, geoid, geoid, intptlat, intptlong FROM zcta_gazetteer
), parsed AS (
    SELECT *, [TRY_CAST(regexp_extract(
        text, '^ *([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?) *$', 1) AS DOUBLE)
        FOR text IN [intptlat, intptlong]] AS point
    FROM entries
)
SELECT kind, lookup_key, first(point[1] ORDER BY name, geoid) AS lat,
    first(point[2] ORDER BY name, geoid) AS lon, count(*) AS entries
FROM parsed
WHERE list_count(point) = 2
GROUP BY ALL
