-- uses: exact_addresses, centroid_lookup
SELECT address, city, state, zip, a.lat, a.lon,
    2 * 6371.0088 * asin(sqrt(pow(sin(radians(c.lat - a.lat) / 2), 2)
        + cos(radians(a.lat)) * cos(radians(c.lat)) * pow(sin(radians(c.lon - a.lon) / 2), 2)))
        AS distance_km,
    transactions, obligation
FROM exact_addresses a JOIN centroid_lookup c ON kind = 'zcta' AND lookup_key = zip
WHERE distance_km > 50
