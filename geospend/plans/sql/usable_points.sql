-- uses: street_forms
SELECT point_id, cleaned AS address,
    upper(trim(p.city, ' ' || chr(160))) AS city,
    upper(trim(p.state, ' ' || chr(160))) AS state,
    trim(p.zip, ' ' || chr(160))[1:5] AS zip,
    lat, lon, tiger_line_id, side, added_at
FROM address_points p LEFT JOIN street_forms ON line = street
WHERE lon BETWEEN -180 AND 180 AND lat BETWEEN -90 AND 90
