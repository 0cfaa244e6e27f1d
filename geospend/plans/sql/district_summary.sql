-- uses: congress_facts, mapped_districts
WITH districts AS (
    FROM mapped_districts UNION SELECT geoid FROM congress_facts
), agencies AS (
    SELECT geoid, agency, sum(amount)::DECIMAL(30, 2) AS received FROM congress_facts
    WHERE agency IS NOT NULL GROUP BY geoid, agency
    QUALIFY row_number() OVER (PARTITION BY geoid ORDER BY received DESC, agency) = 1
), vendors AS (
    SELECT geoid, vendor, sum(amount)::DECIMAL(30, 2) AS received FROM congress_facts
    WHERE vendor IS NOT NULL GROUP BY geoid, vendor
    QUALIFY row_number() OVER (PARTITION BY geoid ORDER BY received DESC, vendor) = 1
)
SELECT d.geoid, coalesce(sum(amount), 0)::DECIMAL(30, 2) AS total_obligation,
    count(amount) AS transactions, count(DISTINCT award) AS awards,
    count(DISTINCT f.vendor) AS vendors, a.agency AS top_agency, a.received AS top_agency_obligation,
    v.vendor AS top_vendor, v.received AS top_vendor_obligation
FROM districts d
LEFT JOIN congress_facts f ON f.geoid IS NOT DISTINCT FROM d.geoid
LEFT JOIN agencies a ON a.geoid IS NOT DISTINCT FROM d.geoid
LEFT JOIN vendors v ON v.geoid IS NOT DISTINCT FROM d.geoid
GROUP BY ALL
