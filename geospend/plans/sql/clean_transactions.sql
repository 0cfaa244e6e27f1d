-- uses: marked_actions, street_forms
SELECT a.* EXCLUDE (domestic),
    trim(recipient_uei, ' ' || chr(160)) AS clean_uei,
    trim(recipient_name, ' ' || chr(160)) AS clean_name,
    cleaned AS clean_address,
    upper(trim(recipient_city_name, ' ' || chr(160))) AS clean_city,
    upper(trim(recipient_state_code, ' ' || chr(160))) AS clean_state,
    trim(recipient_zip_4_code, ' ' || chr(160))[1:5] AS clean_zip
FROM marked_actions a LEFT JOIN street_forms ON line = recipient_address_line_1
WHERE domestic
