-- Every edge of a tidy ring, from p to q, and again from its lower end (x1, y1) to its upper end.
-- uses: tidy_rings
WITH edges AS (
    SELECT layer, shape_id, ring_no, unnest(range(len(ring) - 1)) AS edge_no,
        unnest(ring[:-2]) AS p, unnest(ring[2:]) AS q
    FROM tidy_rings
)
SELECT *, if([p[2], p[1]] < [q[2], q[1]], p || q, q || p) AS ends,
    ends[1] AS x1, ends[2] AS y1, ends[3] AS x2, ends[4] AS y2
FROM edges
