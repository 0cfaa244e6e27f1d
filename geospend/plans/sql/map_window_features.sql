-- uses: address_pins, normalize_rings, seat_features
WITH parts AS (
    SELECT 'pin' AS layer, NULL::BIGINT AS shape_id, address, city, state, zip,
        lon AS min_x, lat AS min_y, lon AS max_x, lat AS max_y
    FROM address_pins
    UNION ALL BY NAME
    SELECT layer, shape_id, min_x, min_y, max_x, max_y
    FROM normalize_rings
    WHERE layer = 'installation' OR shape_id IN (SELECT objectid FROM seat_features)
), windows AS (
    SELECT geoid, min(min_x) AS west, min(min_y) AS south, max(max_x) AS east, max(max_y) AS north
    FROM normalize_rings JOIN seat_features ON layer = 'district' AND shape_id = objectid
    WHERE geoid IS NOT NULL
    GROUP BY ALL
)
SELECT geoid, layer, shape_id, address, city, state, zip,
    bool_and(west <= min_x AND max_x <= east AND south <= min_y AND max_y <= north) AS inside
FROM windows, parts
GROUP BY ALL
HAVING bool_or(west <= max_x AND min_x <= east AND south <= max_y AND min_y <= north)
