-- uses: typed_rows, outside_answers, location_keys, centroid_offers, tier_labels
WITH exact AS (
    SELECT DISTINCT location, point FROM typed_rows JOIN outside_answers USING (place)
    WHERE point IS NOT NULL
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
SELECT contract_transaction_unique_key, archive_name, federal_action_obligation,
    clean_uei, clean_name, clean_address, clean_city, clean_state, clean_zip,
    point[1] AS lat, point[2] AS lon, match
FROM typed_rows t LEFT JOIN best b
    ON b.location = if(list_count([uei, name, address, city, state, zip, cd, county]) = 8,
                       t.location, NULL)
