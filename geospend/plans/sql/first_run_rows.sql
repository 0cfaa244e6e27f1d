-- The geocoded table after a run over what had arrived by the start of March 2026.
-- uses: typed_rows, usable_points, location_keys, centroid_offers, tier_labels
WITH seen AS (
    FROM typed_rows WHERE loaded_at < TIMESTAMPTZ '2026-03-01 00:00:00+00'
), exact AS (
    SELECT location, min([lat, lon]) AS point
    FROM seen JOIN usable_points USING (address, city, state, zip)
    WHERE added_at < TIMESTAMPTZ '2026-03-01 00:00:00+00' AND '' NOT IN (address, city, state, zip)
    GROUP BY ALL
    HAVING count(DISTINCT (lat, lon)) = 1
), offers AS (
    SELECT tier, key, min(point) AS point FROM exact JOIN location_keys USING (location)
    WHERE tier NOT IN (9, 10)
    GROUP BY ALL
    UNION ALL FROM centroid_offers
), options AS (
    SELECT location, tier, point FROM location_keys JOIN offers USING (tier, key)
    UNION ALL SELECT location, 0, point FROM exact
), best AS (
    FROM options JOIN tier_labels USING (tier) QUALIFY tier = min(tier) OVER (PARTITION BY location)
)
SELECT s.location, place, amount, point[1] AS lat, point[2] AS lon, match, tier
FROM seen s LEFT JOIN best b
    ON b.location = if(list_count([uei, name, address, city, state, zip, cd, county]) = 8,
                       s.location, NULL)
