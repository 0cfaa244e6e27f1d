-- uses: typed_rows, outside_answers, address_answers, district_edges, point_districts
WITH addresses AS (
    SELECT place, address, city, state, zip, count(*) AS transactions,
        coalesce(sum(amount), 0)::DECIMAL(30, 2) AS obligation
    FROM typed_rows GROUP BY ALL
), holders AS (
    SELECT place, geoid FROM outside_answers JOIN district_edges ON y1 <= point[1] AND point[1] < y2
    WHERE point[2] < x1 + (point[1] - y1) * (x2 - x1) / (y2 - y1)
    GROUP BY place, geoid, shape_id
    HAVING count(*) % 2 = 1
)
SELECT address, city, state, zip, o.match AS outside_match,
    coalesce(l.match, 'No_Match') AS lookup_match, outside_geoid, geoid AS lookup_geoid,
    2 * 6371.0088 * asin(sqrt(sin(radians(lat - point[1]) / 2) ** 2 + cos(radians(lat))
        * cos(radians(point[1])) * sin(radians(lon - point[2]) / 2) ** 2)) AS distance_km,
    if(distance_km IS NULL, NULL, outside_geoid IS NOT DISTINCT FROM geoid) AS same_district,
    transactions, obligation
FROM addresses
LEFT JOIN outside_answers o USING (place)
LEFT JOIN (SELECT place, min(geoid) AS outside_geoid FROM holders GROUP BY ALL) USING (place)
LEFT JOIN address_answers l USING (address, city, state, zip)
LEFT JOIN point_districts USING (lat, lon)
