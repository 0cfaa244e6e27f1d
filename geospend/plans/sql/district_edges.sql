-- The edges of the features of mapped districts.
-- uses: tidy_edges, seat_features
SELECT geoid, e.* FROM tidy_edges e JOIN seat_features ON layer = 'district' AND shape_id = objectid
WHERE geoid IS NOT NULL
