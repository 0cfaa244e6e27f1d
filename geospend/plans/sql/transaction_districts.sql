-- uses: typed_rows, location_points, point_districts
SELECT contract_transaction_unique_key AS transaction_key, contract_award_unique_key AS award,
    awarding_agency_name AS agency, uei, name AS vendor, cd, naics_code, amount, action_day,
    fiscal_year, congress, lat, lon, match, geoid
FROM typed_rows
LEFT JOIN location_points USING (location)
LEFT JOIN point_districts USING (lat, lon)
