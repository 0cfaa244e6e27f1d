-- uses: raw_rings
SELECT shape_id, ring_no, (generate_subscripts(ring, 1) - 1)::INT AS vertex_no,
    unnest(ring)[1] AS lon, unnest(ring)[2] AS lat
FROM raw_rings
WHERE layer = 'prior'
