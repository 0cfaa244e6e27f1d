-- uses: congress_facts
WITH totals AS (
    SELECT CASE WHEN geoid IS NOT NULL THEN 'district' WHEN prefix IS NOT NULL THEN 'state'
                ELSE 'nation' END AS level,
        coalesce(geoid, prefix) AS area, grouping(agency) = 1 AS all_agencies, agency, prefix,
        sum(amount)::DECIMAL(30, 2) AS obligation, count(*) AS transactions,
        count(DISTINCT award) AS awards, count(DISTINCT vendor) AS vendors
    FROM (SELECT *, geoid[1:2] AS prefix FROM congress_facts WHERE geoid IS NOT NULL)
    GROUP BY ROLLUP (prefix, geoid), ROLLUP (agency)
    HAVING count(*) > 0
)
SELECT level, area, all_agencies, agency, state_name, obligation, transactions, awards, vendors
FROM totals LEFT JOIN state_codes ON statefp = prefix
