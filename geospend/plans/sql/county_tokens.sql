-- Every county name of any input with its token. DuckDB has no NFKD, so this folds accents but not
-- ligatures or full-width letters.
SELECT county, regexp_replace(regexp_replace(
    translate(strip_accents(trim(upper(county), E' \t\n\r' || chr(160))), '()' || chr(160), '   '),
    '\s(COUNTY|MUNICIPIO|BOROUGH|PARISH|CENSUS AREA|MUNICIPALITY|CITY AND BOROUGH|PLANNING REGION|CITY)$',
    ''), '[^A-Z0-9]', '', 'g') AS token
FROM (
    SELECT name AS county FROM county_gazetteer
    UNION SELECT recipient_county_name FROM contract_actions
)
