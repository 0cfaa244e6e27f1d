-- uses: typed_rows, second_run_points
SELECT contract_transaction_unique_key, archive_name, federal_action_obligation,
    clean_uei, clean_name, clean_address, clean_city, clean_state, clean_zip, lat, lon, match
FROM typed_rows LEFT JOIN second_run_points USING (location)
