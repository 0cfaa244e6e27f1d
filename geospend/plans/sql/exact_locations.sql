-- Every location, with its point if its address is a Match.
-- uses: typed_rows, address_answers
SELECT DISTINCT location, place, uei, name, address, city, state, zip, cd, county, lat, lon
FROM typed_rows LEFT JOIN address_answers USING (address, city, state, zip)
