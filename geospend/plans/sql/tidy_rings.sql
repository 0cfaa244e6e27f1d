-- uses: raw_rings
WITH finite AS (
    SELECT * EXCLUDE (ring), [v[1:2] FOR v IN ring IF isfinite(v[1]) AND isfinite(v[2])] AS f
    FROM raw_rings
), steady AS (
    SELECT *, list_filter(f, lambda v, i: i = 1 OR v != f[i - 1]) AS s FROM finite
)
SELECT layer, shape_id, ring_no, if(s[1] = s[-1], s, s || s[1:1]) AS ring
FROM steady
WHERE len(ring) >= 4
