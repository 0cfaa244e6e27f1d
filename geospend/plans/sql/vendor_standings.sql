-- Every vendor's place in each district during the 118th Congress.
-- uses: congress_facts
SELECT geoid, (row_number() OVER (PARTITION BY geoid ORDER BY sum(amount) DESC, vendor))::INT
        AS position,
    vendor, sum(amount)::DECIMAL(30, 2) AS obligation, count(*) AS transactions,
    count(DISTINCT award) AS awards
FROM congress_facts
WHERE geoid IS NOT NULL AND vendor IS NOT NULL
GROUP BY geoid, vendor
