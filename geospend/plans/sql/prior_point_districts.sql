-- The earlier district of every point of the 118th Congress that lies in one.
-- uses: congress_facts, tidy_edges
SELECT lat, lon, min(geoid) AS prior_geoid
FROM (
    SELECT lat, lon, geoid
    FROM (SELECT DISTINCT lat, lon FROM congress_facts)
    JOIN (FROM tidy_edges WHERE layer = 'prior') ON y1 <= lat AND lat < y2
    JOIN prior_districts USING (shape_id)
    WHERE geoid NOT LIKE '%ZZ' AND lon < x1 + (lat - y1) * (x2 - x1) / (y2 - y1)
    GROUP BY lat, lon, geoid, shape_id
    HAVING count(*) % 2 = 1
)
GROUP BY ALL
