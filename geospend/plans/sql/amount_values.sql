-- Every published amount with the dollars that it stands for.
SELECT text, TRY_CAST(regexp_extract(
    text, '^ *([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?) *$', 1) AS DECIMAL(20, 2)) AS value
FROM (
    SELECT DISTINCT unnest([
        federal_action_obligation, total_dollars_obligated, total_outlayed_amount_for_overall_award,
        current_total_value_of_award, potential_total_value_of_award]) AS text
    FROM contract_actions
)
