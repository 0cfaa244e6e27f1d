-- uses: typed_rows
SELECT address, city, state, zip,
    sha256(array_to_string(
        [coalesce(strlen(field) || ':' || field, '-1') FOR field IN [address, city, state, zip]], ':'
    ))[1:32] AS address_id,
    count(*) AS transactions, count(DISTINCT uei) AS ueis,
    count(DISTINCT recipient_address_line_1) AS spellings
FROM typed_rows
GROUP BY address, city, state, zip
