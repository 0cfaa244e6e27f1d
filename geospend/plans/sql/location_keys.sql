-- Every location's key in each tier where none of its parts is null.
-- uses: typed_rows, county_tokens
SELECT * FROM (
    SELECT location, unnest(range(1, 12))::INT AS tier, unnest([
        [uei, address, city, state], [uei, zip], [uei, city, state], [uei, cd], [uei, state],
        [cd, zip], [cd, city], [zip], [zip],
        [trim(state, E' \t\n\r' || chr(160)) || '|' || token], [cd]]) AS key
    FROM (SELECT DISTINCT location, uei, address, city, state, zip, cd, county FROM typed_rows)
    LEFT JOIN county_tokens USING (county)
)
WHERE list_count(key) = len(key)
