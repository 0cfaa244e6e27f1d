-- The district layer without its outlines.
-- uses: seat_features, tidy_rings
WITH numbered AS (
    SELECT *, if(regexp_full_match(office_id[3:], '[0-9]+'), office_id[3:], NULL)::HUGEINT AS n
    FROM seat_features LEFT JOIN state_codes USING (statefp)
)
SELECT objectid, geoid, cdsessn,
    trim(regexp_replace(concat_ws(' ', firstname, middlename, lastname), '[\pZ\t-\r\x85]+', ' ', 'g'))
        AS rep_name,
    state_name || if(office_id[3:] = '00', '', ' ' || n || CASE
        WHEN n % 100 IN (11, 12, 13) THEN 'th'
        WHEN n % 10 = 1 THEN 'st' WHEN n % 10 = 2 THEN 'nd' WHEN n % 10 = 3 THEN 'rd'
        ELSE 'th' END) AS district_pretty,
    party, bioguide_id, coalesce(array_to_string(slugs, ';'), '') AS committees,
    objectid IN (SELECT shape_id FROM tidy_rings WHERE layer = 'district') AS has_geometry
FROM numbered
