-- uses: transaction_districts, marked_actions, amount_values, day_values
SELECT fiscal_year, outcome, count(*) AS actions, count(*) - count(amount) AS null_amounts,
    coalesce(sum(amount), 0)::DECIMAL(30, 2) AS obligation
FROM (
    SELECT fiscal_year, amount,
        CASE WHEN lat IS NULL THEN 'unlocated' WHEN geoid IS NULL THEN 'outside'
             WHEN match = 'Match' THEN 'exact' ELSE 'approximate' END AS outcome
    FROM transaction_districts
    UNION ALL
    SELECT fiscal_year, a.value, 'foreign'
    FROM marked_actions
    LEFT JOIN amount_values a ON a.text = federal_action_obligation
    LEFT JOIN day_values d ON d.text = action_date
    WHERE NOT domestic
)
GROUP BY ALL
