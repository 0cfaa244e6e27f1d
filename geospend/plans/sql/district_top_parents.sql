-- uses: congress_facts, vendor_ultimate_parents
SELECT geoid, (row_number() OVER (PARTITION BY geoid ORDER BY sum(amount) DESC, root_uei))::INT
        AS position,
    root_uei, sum(amount)::DECIMAL(30, 2) AS obligation, count(DISTINCT uei) AS members,
    count(*) AS transactions
FROM congress_facts JOIN vendor_ultimate_parents USING (uei)
WHERE geoid IS NOT NULL
GROUP BY geoid, root_uei
QUALIFY position <= 3
