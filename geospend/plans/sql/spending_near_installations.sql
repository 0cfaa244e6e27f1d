-- A tenth of a degree of latitude is more than 10 km.
-- uses: exact_addresses, tidy_edges
WITH points AS (
    SELECT DISTINCT lat, lon FROM exact_addresses
), site_edges AS (
    FROM tidy_edges WHERE layer = 'installation'
), claims AS (
    SELECT lat, lon, shape_id AS site_id, false AS inside,
        2 * 6371.0088 * asin(sqrt(pow(sin(radians(p[2] - lat) / 2), 2)
            + cos(radians(lat)) * cos(radians(p[2])) * pow(sin(radians(p[1] - lon) / 2), 2))) AS km
    FROM points JOIN site_edges ON p[2] BETWEEN lat - 0.1 AND lat + 0.1
    WHERE km <= 10
    UNION ALL
    SELECT lat, lon, shape_id, true, 0
    FROM points JOIN site_edges ON y1 <= lat AND lat < y2
    WHERE lon < x1 + (lat - y1) * (x2 - x1) / (y2 - y1)
    GROUP BY lat, lon, shape_id
    HAVING count(*) % 2 = 1
), owners AS (
    FROM claims
    QUALIFY row_number() OVER (PARTITION BY lat, lon ORDER BY km, site_id, inside DESC) = 1
)
SELECT site_id, count(address) AS addresses,
    coalesce(sum(a.transactions), 0)::BIGINT AS transactions,
    coalesce(sum(a.obligation), 0)::DECIMAL(30, 2) AS obligation,
    coalesce(sum(a.obligation) FILTER (inside), 0)::DECIMAL(30, 2) AS inside_obligation
FROM installations LEFT JOIN owners USING (site_id) LEFT JOIN exact_addresses a USING (lat, lon)
GROUP BY site_id
