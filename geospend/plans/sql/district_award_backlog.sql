-- uses: typed_rows, archive_standing, location_points, point_districts
WITH awards AS (
    SELECT geoid, end_day, end_day < DATE '2027-06-30' AS expires,
        if(award_potential < award_obligated, 0, award_potential - award_obligated) AS room
    FROM typed_rows
    LEFT JOIN location_points USING (location)
    LEFT JOIN point_districts USING (lat, lon)
    WHERE action_day <= DATE '2026-06-30' AND contract_award_unique_key IS NOT NULL
        AND archive_name IN (SELECT path FROM archive_standing WHERE origin = 'load' AND is_current)
    QUALIFY row_number() OVER (PARTITION BY contract_award_unique_key ORDER BY action_day DESC,
        modification_number DESC, award_potential DESC, award_obligated DESC, end_day DESC,
        geoid DESC) = 1
)
SELECT geoid, count(*) AS awards, count(*) - count(room) AS unknown_awards,
    coalesce(sum(room), 0)::DECIMAL(30, 2) AS headroom, count(*) FILTER (expires) AS expiring_awards,
    coalesce(sum(room) FILTER (expires), 0)::DECIMAL(30, 2) AS expiring_headroom
FROM awards
WHERE end_day >= DATE '2026-06-30'
GROUP BY geoid
