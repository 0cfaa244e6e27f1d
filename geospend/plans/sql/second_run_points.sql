-- The point that each location's transactions have after a refresh with all the data.
-- uses: first_run_rows, exact_locations, location_keys, centroid_offers, tier_labels
WITH exact AS (
    SELECT location, [lat, lon] AS point FROM exact_locations
    WHERE lat IS NOT NULL AND place NOT IN (SELECT place FROM first_run_rows)
    UNION
    SELECT l.location, [r.lat, r.lon]
    FROM exact_locations l
    JOIN (SELECT DISTINCT place, lat, lon FROM first_run_rows WHERE tier = 0) r USING (place)
), offers AS (
    SELECT tier, key, min(point) AS point FROM exact JOIN location_keys USING (location)
    WHERE tier NOT IN (9, 10)
    GROUP BY ALL
    UNION ALL FROM centroid_offers
), fresh AS (
    SELECT location, tier, point FROM location_keys JOIN offers USING (tier, key)
    UNION ALL SELECT location, 0, point FROM exact
), options AS (
    SELECT 0 AS age, location, tier, point FROM fresh JOIN exact_locations USING (location)
    WHERE list_count([uei, name, address, city, state, zip, cd, county]) = 8
    UNION ALL
    SELECT 1, l.location, tier, [r.lat, r.lon]
    FROM exact_locations l
    JOIN (SELECT DISTINCT place, tier, lat, lon FROM first_run_rows WHERE tier > 0) r USING (place)
)
SELECT location, point[1] AS lat, point[2] AS lon, match
FROM options JOIN tier_labels USING (tier)
QUALIFY row_number() OVER (PARTITION BY location ORDER BY age, tier, point) = 1
