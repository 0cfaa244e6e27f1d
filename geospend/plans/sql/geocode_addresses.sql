-- uses: typed_rows, address_answers
SELECT address, city, state, zip, coalesce(match, 'No_Match') AS match,
    coalesce(candidates, 0) AS candidates, lat, lon, tiger_line_id, side
FROM (SELECT DISTINCT address, city, state, zip FROM typed_rows)
LEFT JOIN address_answers USING (address, city, state, zip)
