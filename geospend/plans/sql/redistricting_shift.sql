-- uses: congress_facts, prior_point_districts
SELECT prior_geoid, geoid, count(*) AS transactions, count(DISTINCT (lat, lon)) AS points,
    sum(amount)::DECIMAL(30, 2) AS obligation
FROM congress_facts LEFT JOIN prior_point_districts USING (lat, lon)
WHERE lat IS NOT NULL
GROUP BY ALL
