-- uses: centroid_lookup
SELECT if(kind = 'zcta', 9, 10) AS tier, [lookup_key] AS key, [lat, lon] AS point
FROM centroid_lookup
