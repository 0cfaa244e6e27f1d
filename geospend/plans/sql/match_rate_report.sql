-- uses: typed_rows, location_points, tier_labels
WITH tiered AS (
    SELECT location, amount, coalesce(tier, 12) AS tier
    FROM typed_rows LEFT JOIN location_points USING (location)
), counted AS (
    SELECT tier, match,
        CASE tier WHEN 0 THEN 'exact' WHEN 12 THEN 'none' ELSE 'approximate' END AS kind,
        count(DISTINCT location) AS locations, count(location) AS transactions,
        coalesce(sum(amount), 0)::DECIMAL(30, 2) AS obligation
    FROM tier_labels LEFT JOIN tiered USING (tier)
    GROUP BY ALL
)
SELECT *, sum(locations) OVER (ORDER BY tier) / nullif(sum(locations) OVER (), 0) cumulative_share
FROM counted
