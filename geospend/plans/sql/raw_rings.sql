-- One row per ring of every layer; the earlier districts are converted to degrees.
SELECT layer, shape_id, (generate_subscripts(rings, 1) - 1)::INT AS ring_no, unnest(rings) AS ring
FROM (
    SELECT 'district' AS layer, objectid AS shape_id, geometry.rings FROM district_features
    UNION ALL
    SELECT 'installation', site_id, rings FROM installations
    UNION ALL
    SELECT 'prior', shape_id, [
        [[degrees(v[1] / 6378137), degrees(atan(sinh(v[2] / 6378137)))] FOR v IN r] FOR r IN rings]
    FROM prior_districts
)
