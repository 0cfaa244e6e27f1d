-- The point of every location that has one after the fallback.
-- uses: exact_locations, location_keys, centroid_offers, tier_labels
WITH offers AS (
    SELECT tier, key, min([lat, lon]) AS point
    FROM exact_locations JOIN location_keys USING (location)
    WHERE lat IS NOT NULL AND tier NOT IN (9, 10)
    GROUP BY ALL
    UNION ALL FROM centroid_offers
), options AS (
    SELECT location, tier, point FROM location_keys JOIN offers USING (tier, key)
    UNION ALL SELECT location, 0, [lat, lon] FROM exact_locations WHERE lat IS NOT NULL
)
SELECT location, point[1] AS lat, point[2] AS lon, match, tier
FROM options JOIN tier_labels USING (tier)
QUALIFY tier = min(tier) OVER (PARTITION BY location)
