-- uses: typed_rows, location_points
SELECT DISTINCT uei, name, address, city, state, zip, cd, county, lat, lon, match, tier
FROM typed_rows LEFT JOIN location_points USING (location)
