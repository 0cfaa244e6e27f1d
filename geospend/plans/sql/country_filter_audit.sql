-- uses: marked_actions, amount_values
SELECT recipient_country_code, recipient_country_name, domestic, count(*) AS actions,
    coalesce(sum(value), 0)::DECIMAL(30, 2) AS obligation
FROM marked_actions LEFT JOIN amount_values ON text = federal_action_obligation
GROUP BY ALL
