-- uses: street_forms
SELECT recipient_address_line_1, cleaned AS clean_address, count(*) AS actions
FROM contract_actions JOIN street_forms ON line = recipient_address_line_1
GROUP BY ALL
