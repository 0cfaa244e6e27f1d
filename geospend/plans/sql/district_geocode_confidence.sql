-- uses: congress_facts
SELECT geoid, count(*) AS transactions,
    sum(if(match = 'Match', amount, 0))::DECIMAL(30, 2) AS exact_obligation,
    sum(if(match LIKE 'UEI%', amount, 0))::DECIMAL(30, 2) AS same_vendor_obligation,
    (sum(amount) - exact_obligation - same_vendor_obligation)::DECIMAL(30, 2) AS area_obligation,
    sum(if(match = 'Match', abs(amount), 0))::DOUBLE / nullif(sum(abs(amount)), 0) AS exact_share
FROM congress_facts
WHERE geoid IS NOT NULL
GROUP BY geoid
