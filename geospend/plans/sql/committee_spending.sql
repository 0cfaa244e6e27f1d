-- uses: committee_flags, district_agency_pivot
WITH compared AS (
    SELECT committee, agency,
        count(*) FILTER (is_member) AS member_districts,
        count(*) FILTER (NOT is_member) AS other_districts,
        coalesce(sum(obligation) FILTER (is_member), 0)::DECIMAL(30, 2) AS member_obligation,
        coalesce(sum(obligation) FILTER (NOT is_member), 0)::DECIMAL(30, 2) AS other_obligation
    FROM (SELECT committee, geoid, max(flag) = 1 AS is_member FROM committee_flags GROUP BY ALL)
    JOIN district_agency_pivot USING (geoid)
    GROUP BY ALL
)
SELECT *, CASE WHEN member_districts > 0 AND other_obligation > 0 THEN
    (member_obligation::DOUBLE / member_districts) / (other_obligation::DOUBLE / other_districts)
    END AS ratio
FROM compared
