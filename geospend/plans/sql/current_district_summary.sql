-- uses: typed_rows, archive_standing, location_points, point_districts, mapped_districts
WITH facts AS (
    SELECT geoid, contract_award_unique_key AS award, awarding_agency_name AS agency,
        name AS vendor, coalesce(amount, 0) AS dollars,
        sum(dollars) OVER (PARTITION BY geoid, agency)::DECIMAL(30, 2) AS agency_sum,
        sum(dollars) OVER (PARTITION BY geoid, vendor)::DECIMAL(30, 2) AS vendor_sum
    FROM (
        SELECT DISTINCT * EXCLUDE (archive_name, loaded_at) FROM typed_rows
        WHERE congress = 118 AND archive_name IN (
            SELECT path FROM archive_standing WHERE origin = 'load' AND is_current)
    )
    LEFT JOIN location_points USING (location)
    LEFT JOIN point_districts USING (lat, lon)
    UNION ALL BY NAME FROM mapped_districts
)
SELECT geoid, coalesce(sum(dollars), 0)::DECIMAL(30, 2) AS total_obligation,
    count(dollars) AS transactions, count(DISTINCT award) AS awards,
    count(DISTINCT vendor) AS vendors,
    any_value(agency ORDER BY agency_sum DESC, agency) AS top_agency,
    max(agency_sum) FILTER (agency IS NOT NULL) AS top_agency_obligation,
    any_value(vendor ORDER BY vendor_sum DESC, vendor) AS top_vendor,
    max(vendor_sum) FILTER (vendor IS NOT NULL) AS top_vendor_obligation
FROM facts
GROUP BY geoid
