-- The district of every address point and centroid that lies in one.
-- uses: district_edges, centroid_lookup
SELECT lat, lon, min(geoid) AS geoid, count(DISTINCT geoid)::INT AS candidates
FROM (
    SELECT lat, lon, geoid
    FROM (SELECT lat, lon FROM address_points UNION SELECT lat, lon FROM centroid_lookup)
    JOIN district_edges ON y1 <= lat AND lat < y2
    WHERE isfinite(lon) AND lon < x1 + (lat - y1) * (x2 - x1) / (y2 - y1)
    GROUP BY lat, lon, geoid, shape_id
    HAVING count(*) % 2 = 1
)
GROUP BY ALL
