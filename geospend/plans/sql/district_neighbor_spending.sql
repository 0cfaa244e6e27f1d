-- uses: district_summary, district_edges
WITH pairs AS (
    SELECT DISTINCT a.geoid, b.geoid AS neighbor
    FROM district_edges a JOIN district_edges b USING (x1, y1, x2, y2)
    WHERE a.geoid != b.geoid
)
SELECT d.geoid, d.total_obligation AS obligation, count(neighbor) AS neighbors,
    coalesce(sum(n.total_obligation), 0)::DECIMAL(30, 2) AS neighbor_obligation,
    first(neighbor ORDER BY n.total_obligation DESC, neighbor) AS top_neighbor
FROM district_summary d
LEFT JOIN pairs USING (geoid)
LEFT JOIN district_summary n ON n.geoid = neighbor
WHERE d.geoid IS NOT NULL
GROUP BY ALL
