-- uses: typed_rows, location_points
SELECT contract_transaction_unique_key, archive_name, federal_action_obligation,
    clean_uei, clean_name, clean_address, clean_city, clean_state, clean_zip, lat, lon, match
FROM typed_rows t LEFT JOIN location_points p
    ON p.location = if(list_count([uei, name, address, city, state, zip, cd, county]) = 8,
                       t.location, NULL)
