-- The district features that have a seat, with the slugs of their committees.
SELECT objectid, attributes.*, list_sort(list_distinct(
    [nullif(trim(regexp_replace(lower(piece), '[^a-z0-9]+', '_', 'g'), '_'), '')
        FOR piece IN string_split(coalesce(attributes.committee_assignments, ''), ';')])) AS slugs
FROM district_features
WHERE attributes.geoid IS NULL OR attributes.geoid NOT LIKE '%ZZ'
