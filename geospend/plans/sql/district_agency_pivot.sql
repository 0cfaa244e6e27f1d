-- uses: congress_facts, mapped_districts
WITH cells AS (
    SELECT geoid, unnest((
        SELECT list(DISTINCT agency) FROM congress_facts
        WHERE geoid IS NOT NULL AND agency IS NOT NULL)) AS agency
    FROM mapped_districts
), leaders AS (
    SELECT geoid, agency, vendor AS top_vendor FROM congress_facts
    WHERE vendor IS NOT NULL GROUP BY geoid, agency, vendor
    QUALIFY row_number() OVER (PARTITION BY geoid, agency ORDER BY sum(amount) DESC, vendor) = 1
)
SELECT geoid, agency, coalesce(sum(amount), 0)::DECIMAL(30, 2) AS obligation,
    count(amount) AS transactions, count(DISTINCT award) AS awards, top_vendor
FROM cells LEFT JOIN congress_facts USING (geoid, agency) LEFT JOIN leaders USING (geoid, agency)
GROUP BY ALL
