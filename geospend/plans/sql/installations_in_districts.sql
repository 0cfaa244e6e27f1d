-- uses: tidy_edges, district_edges
WITH site_edges AS (
    FROM tidy_edges WHERE layer = 'installation'
), pairs AS (
    SELECT a.shape_id AS site_id, geoid
    FROM site_edges a JOIN district_edges b ON a.y1 <= b.y2 AND b.y1 <= a.y2
    WHERE greatest(least(a.x1, a.x2), least(b.x1, b.x2))
            <= least(greatest(a.x1, a.x2), greatest(b.x1, b.x2))
        AND sign((a.x2 - a.x1) * (b.y1 - a.y1) - (a.y2 - a.y1) * (b.x1 - a.x1))
          * sign((a.x2 - a.x1) * (b.y2 - a.y1) - (a.y2 - a.y1) * (b.x2 - a.x1)) <= 0
        AND sign((b.x2 - b.x1) * (a.y1 - b.y1) - (b.y2 - b.y1) * (a.x1 - b.x1))
          * sign((b.x2 - b.x1) * (a.y2 - b.y1) - (b.y2 - b.y1) * (a.x2 - b.x1)) <= 0
    UNION
    SELECT v.shape_id, geoid
    FROM site_edges v JOIN district_edges e ON e.y1 <= v.y1 AND v.y1 < e.y2
    WHERE v.edge_no = 0 AND v.x1 < e.x1 + (v.y1 - e.y1) * (e.x2 - e.x1) / (e.y2 - e.y1)
    GROUP BY v.shape_id, v.ring_no, e.shape_id, geoid
    HAVING count(*) % 2 = 1
    UNION
    SELECT e.shape_id, geoid
    FROM district_edges v JOIN site_edges e ON e.y1 <= v.y1 AND v.y1 < e.y2
    WHERE v.edge_no = 0 AND v.x1 < e.x1 + (v.y1 - e.y1) * (e.x2 - e.x1) / (e.y2 - e.y1)
    GROUP BY v.shape_id, v.ring_no, e.shape_id, geoid
    HAVING count(*) % 2 = 1
)
SELECT site_id, geoid, site_name, count(geoid) OVER (PARTITION BY site_id) AS districts
FROM installations LEFT JOIN pairs USING (site_id)
