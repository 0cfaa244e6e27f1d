-- uses: point_districts
SELECT point_id, geoid, coalesce(candidates, 0) AS candidates
FROM address_points LEFT JOIN point_districts USING (lat, lon)
