-- uses: tidy_edges
SELECT layer, shape_id, ring_no, (count(*) + 1)::INT AS vertices,
    fsum(p[1] * q[2] - q[1] * p[2]) < 0 AS is_shell,
    sum(sqrt(pow(x2 - x1, 2) + pow(y2 - y1, 2))) AS perimeter,
    min(p[1]) AS min_x, min(p[2]) AS min_y, max(p[1]) AS max_x, max(p[2]) AS max_y
FROM tidy_edges
WHERE layer != 'prior'
GROUP BY ALL
