-- uses: typed_rows
SELECT contract_transaction_unique_key, amount, award_obligated, award_outlayed, award_current,
    award_potential, action_day, start_day, end_day, fiscal_year, congress,
    (list_count([
        federal_action_obligation, total_dollars_obligated, total_outlayed_amount_for_overall_award,
        current_total_value_of_award, potential_total_value_of_award,
        action_date, period_of_performance_start_date, period_of_performance_current_end_date])
     - list_count([amount, award_obligated, award_outlayed, award_current, award_potential])
     - list_count([action_day, start_day, end_day]))::INT AS bad_values
FROM typed_rows
