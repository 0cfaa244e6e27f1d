-- uses: congress_facts
WITH pairs AS (
    SELECT geoid, naics_code[1:2] AS sector, sum(amount)::DECIMAL(30, 2) AS obligation
    FROM congress_facts
    WHERE geoid IS NOT NULL AND regexp_full_match(naics_code, '[0-9]{6}')
    GROUP BY ALL
    HAVING obligation > 0
)
SELECT *, obligation::DOUBLE / sum(obligation) OVER (PARTITION BY geoid) AS share,
    share * sum(obligation) OVER () / sum(obligation) OVER (PARTITION BY sector) location_quotient
FROM pairs
