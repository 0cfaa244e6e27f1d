-- uses: exact_locations, location_keys, tier_labels
SELECT match,
    if(tier <= 5, l.uei, NULL) AS uei,
    if(tier = 1, l.address, NULL) AS address,
    if(tier IN (1, 3, 7), l.city, NULL) AS city,
    if(tier IN (1, 3, 5), l.state, NULL) AS state,
    if(tier IN (2, 6, 8), l.zip, NULL) AS zip,
    if(tier IN (4, 6, 7, 11), l.cd, NULL) AS cd,
    min(l.lat) AS lat, first(l.lon ORDER BY l.lat, l.lon) AS lon, count(*) AS donors
FROM exact_locations l JOIN location_keys USING (location) JOIN tier_labels USING (tier)
WHERE l.lat IS NOT NULL AND tier NOT IN (9, 10)
GROUP BY ALL
