-- uses: raw_rings, tidy_rings, tidy_edges
WITH shapes AS (
    SELECT 'district' AS layer, objectid AS shape_id FROM district_features
    UNION ALL SELECT 'installation', site_id FROM installations
), crossing AS (
    SELECT layer, shape_id, ring_no, count(*) AS pairs
    FROM tidy_edges a JOIN tidy_edges b USING (layer, shape_id, ring_no)
    WHERE layer != 'prior' AND a.edge_no < b.edge_no AND a.y1 <= b.y2 AND b.y1 <= a.y2
        AND sign((a.x2 - a.x1) * (b.y1 - a.y1) - (a.y2 - a.y1) * (b.x1 - a.x1))
          * sign((a.x2 - a.x1) * (b.y2 - a.y1) - (a.y2 - a.y1) * (b.x2 - a.x1)) < 0
        AND sign((b.x2 - b.x1) * (a.y1 - b.y1) - (b.y2 - b.y1) * (a.x1 - b.x1))
          * sign((b.x2 - b.x1) * (a.y2 - b.y1) - (b.y2 - b.y1) * (a.x2 - b.x1)) < 0
    GROUP BY ALL
), counted AS (
    SELECT layer, shape_id, count(ring_no)::INT AS rings,
        (count(*) FILTER (r.ring[1][1:2] != r.ring[-1][1:2]))::INT AS open_rings,
        (count(ring_no) - count(t.ring))::INT AS short_rings,
        coalesce(sum(len(list_filter(r.ring, lambda v, i: i > 1 AND v[1:2] = r.ring[i - 1][1:2]))), 0)
            ::BIGINT AS repeated_vertices,
        coalesce(sum(pairs), 0)::BIGINT AS crossings
    FROM shapes
    LEFT JOIN raw_rings r USING (layer, shape_id)
    LEFT JOIN tidy_rings t USING (layer, shape_id, ring_no)
    LEFT JOIN crossing USING (layer, shape_id, ring_no)
    GROUP BY layer, shape_id
)
SELECT *, rings > 0 AND open_rings = 0 AND short_rings = 0 AND crossings = 0 AS valid FROM counted
