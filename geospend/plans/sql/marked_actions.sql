-- Every action, with whether its recipient is domestic.
SELECT *, coalesce(list_has_any(
    [upper(regexp_replace(country, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g'))
        FOR country IN [recipient_country_code, recipient_country_name]],
    ['USA', 'US', 'UNITED STATES', 'UNITED STATES OF AMERICA']), false) AS domestic
FROM contract_actions
