-- DuckDB counts edits in bytes, so each pair's letters are first mapped to single bytes.
-- uses: geocode_addresses, usable_points
WITH candidates AS (
    SELECT a.address, a.city, state, zip, point_id, p.address AS matched_street, p.lat, p.lon,
        array_to_string(list_distinct(string_split(a.address || p.address, '')), '') AS letters,
        array_to_string([chr(n::INT) FOR n IN range(1, length(letters) + 1)], '') AS bytes
    FROM geocode_addresses a JOIN usable_points p USING (state, zip)
    WHERE match = 'No_Match' AND state != '' AND zip != ''
        AND nullif(regexp_extract(a.address, '^[0-9]+ '), '') = regexp_extract(p.address, '^[0-9]+ ')
)
SELECT address, city, state, zip, point_id, matched_street,
    levenshtein(translate(address, letters, bytes), translate(matched_street, letters, bytes))::INT
        AS edits,
    lat, lon
FROM candidates
WHERE edits <= 2
QUALIFY row_number() OVER (PARTITION BY address, city, state, zip ORDER BY edits, point_id) = 1
