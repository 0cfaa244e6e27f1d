-- The outside geocoder's winning answer for every address that has one.
-- uses: response_lines
SELECT to_json([address, city, state, zip])::VARCHAR AS place, match,
    if(match = 'Match' AND abs(lon) <= 180 AND abs(lat) <= 90, [lat, lon], NULL) AS point
FROM master_requests JOIN response_lines ON origin = 'master' AND id = address_id
QUALIFY row_number() OVER (PARTITION BY place ORDER BY received_at DESC, response_id DESC) = 1
