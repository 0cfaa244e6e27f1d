-- Half a degree of latitude is more than 50 km.
-- uses: usable_points, centroid_lookup
WITH nearest AS (
    SELECT point_id, lookup_key AS nearest_zip,
        2 * 6371.0088 * asin(sqrt(pow(sin(radians(c.lat - p.lat) / 2), 2)
            + cos(radians(p.lat)) * cos(radians(c.lat)) * pow(sin(radians(c.lon - p.lon) / 2), 2)))
            AS distance_km
    FROM usable_points p JOIN centroid_lookup c ON c.lat BETWEEN p.lat - 0.5 AND p.lat + 0.5
    WHERE kind = 'zcta' AND distance_km <= 50
    QUALIFY row_number() OVER (PARTITION BY point_id ORDER BY distance_km, lookup_key) = 1
)
SELECT point_id, nearest_zip, distance_km, zip = nearest_zip AS agrees
FROM usable_points LEFT JOIN nearest USING (point_id)
