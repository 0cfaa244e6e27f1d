-- uses: exact_locations, location_keys, centroid_offers, tier_labels
WITH donors AS (
    SELECT location, place, lat, lon, tier, key
    FROM exact_locations JOIN location_keys USING (location)
    WHERE lat IS NOT NULL
), trials AS (
    SELECT d.location, tier, d.lat, d.lon, min([o.lat, o.lon]) AS p
    FROM donors d JOIN donors o USING (tier, key)
    WHERE tier NOT IN (9, 10) AND d.place != o.place
    GROUP BY ALL
    UNION ALL
    SELECT location, tier, lat, lon, point FROM donors JOIN centroid_offers USING (tier, key)
), errors AS (
    SELECT tier, 2 * 6371.0088 * asin(sqrt(pow(sin(radians(p[1] - lat) / 2), 2)
        + cos(radians(lat)) * cos(radians(p[1])) * pow(sin(radians(p[2] - lon) / 2), 2))) AS km
    FROM trials
)
SELECT tier, match, count(km) AS tested, count(*) FILTER (km <= 1) AS within_1km,
    count(*) FILTER (km <= 10) AS within_10km, avg(km) AS mean_km, max(km) AS max_km
FROM tier_labels LEFT JOIN errors USING (tier)
WHERE tier BETWEEN 1 AND 11
GROUP BY ALL
