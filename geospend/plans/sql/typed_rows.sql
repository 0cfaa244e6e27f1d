-- The transactions with typed values and with their location under its short names.
-- uses: clean_transactions, amount_values, day_values
SELECT t.*,
    a1.value AS amount, a2.value AS award_obligated, a3.value AS award_outlayed,
    a4.value AS award_current, a5.value AS award_potential,
    d1.value AS action_day, d2.value AS start_day, d3.value AS end_day, d1.fiscal_year, d1.congress,
    clean_uei AS uei, clean_name AS name, clean_address AS address, clean_city AS city,
    clean_state AS state, clean_zip AS zip, prime_award_transaction_recipient_cd_current AS cd,
    recipient_county_name AS county,
    to_json([address, city, state, zip])::VARCHAR AS place,
    to_json([uei, name, address, city, state, zip, cd, county])::VARCHAR AS location
FROM clean_transactions t
LEFT JOIN amount_values a1 ON a1.text = federal_action_obligation
LEFT JOIN amount_values a2 ON a2.text = total_dollars_obligated
LEFT JOIN amount_values a3 ON a3.text = total_outlayed_amount_for_overall_award
LEFT JOIN amount_values a4 ON a4.text = current_total_value_of_award
LEFT JOIN amount_values a5 ON a5.text = potential_total_value_of_award
LEFT JOIN day_values d1 ON d1.text = action_date
LEFT JOIN day_values d2 ON d2.text = period_of_performance_start_date
LEFT JOIN day_values d3 ON d3.text = period_of_performance_current_end_date
