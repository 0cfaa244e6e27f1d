-- The rows of the request files that an interrupted run leaves to be written.
-- uses: parse_geocoder_responses
SELECT location_id AS id, nullif(recipient_address_line_1, '') AS street,
    nullif(recipient_city_name, '') AS city, nullif(recipient_state_code, '') AS state,
    nullif(zip5, '') AS zip
FROM address_list
WHERE location_id NOT IN (SELECT id FROM parse_geocoder_responses WHERE accepted)
