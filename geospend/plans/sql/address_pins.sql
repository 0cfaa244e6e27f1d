-- uses: typed_rows, location_points
SELECT address, city, state, zip, lat, lon, match
FROM typed_rows JOIN location_points USING (location)
WHERE congress = 118
QUALIFY row_number() OVER (PARTITION BY place ORDER BY tier, lat, lon) = 1
