-- Every Congress and district, over all agencies (null) and for each.
-- uses: transaction_districts
WITH scoped AS (
    SELECT *, unnest(if(agency IS NULL, [NULL], [NULL, agency])) AS scope
    FROM transaction_districts
    WHERE congress IS NOT NULL AND geoid IS NOT NULL
), summed AS (
    SELECT *, sum(coalesce(amount, 0)) OVER (PARTITION BY congress, geoid, scope, agency) by_agency,
        sum(coalesce(amount, 0)) OVER (PARTITION BY congress, geoid, scope, vendor) AS by_vendor
    FROM scoped
)
SELECT congress, geoid, scope AS agency, coalesce(sum(amount), 0)::DECIMAL(30, 2) total_obligation,
    count(*) AS transactions, count(DISTINCT award) AS awards, count(DISTINCT vendor) AS vendors,
    any_value(summed.agency ORDER BY by_agency DESC, summed.agency) AS top_agency,
    any_value(vendor ORDER BY by_vendor DESC, vendor) AS top_vendor
FROM summed
GROUP BY congress, geoid, scope
