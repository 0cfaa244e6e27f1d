-- uses: transaction_districts, prior_point_districts, mapped_districts
WITH facts AS (
    SELECT congress, if(congress = 118, prior_geoid, geoid) AS district, award, agency, vendor,
        coalesce(amount, 0) AS dollars,
        sum(dollars) OVER (PARTITION BY congress, district, agency)::DECIMAL(30, 2) AS agency_sum,
        sum(dollars) OVER (PARTITION BY congress, district, vendor)::DECIMAL(30, 2) AS vendor_sum
    FROM transaction_districts LEFT JOIN prior_point_districts USING (lat, lon)
    WHERE congress IN (118, 119)
    UNION ALL BY NAME
    SELECT 118 AS congress, geoid AS district FROM prior_districts WHERE geoid NOT LIKE '%ZZ'
    UNION ALL BY NAME SELECT 119 AS congress, geoid AS district FROM mapped_districts
)
SELECT congress, district AS geoid, coalesce(sum(dollars), 0)::DECIMAL(30, 2) AS total_obligation,
    count(dollars) AS transactions, count(DISTINCT award) AS awards,
    count(DISTINCT vendor) AS vendors,
    any_value(agency ORDER BY agency_sum DESC, agency) AS top_agency,
    max(agency_sum) FILTER (agency IS NOT NULL) AS top_agency_obligation,
    any_value(vendor ORDER BY vendor_sum DESC, vendor) AS top_vendor,
    max(vendor_sum) FILTER (vendor IS NOT NULL) AS top_vendor_obligation
FROM facts
GROUP BY congress, district
