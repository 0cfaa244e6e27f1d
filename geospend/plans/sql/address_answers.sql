-- The answer for every complete address that has a usable point.
-- uses: usable_points
WITH fits AS (
    SELECT address, city, state, zip, count(DISTINCT (lat, lon)) AS candidates,
        min(point_id) AS first_id
    FROM usable_points
    WHERE address != '' AND city != '' AND state != '' AND zip != ''
    GROUP BY ALL
)
SELECT f.* EXCLUDE (first_id), if(candidates = 1, 'Match', 'Tie') AS match,
    lat, lon, tiger_line_id, side
FROM fits f LEFT JOIN usable_points ON point_id = first_id AND candidates = 1
