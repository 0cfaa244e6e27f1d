-- uses: seat_features
WITH listed AS (SELECT list_sort(list_distinct(flatten(list(slugs)))) AS slugs FROM seat_features)
SELECT objectid, committee, geoid, list_position((FROM listed), committee) AS position,
    list_contains(slugs, committee)::INT AS flag
FROM (SELECT *, unnest((FROM listed)) AS committee FROM seat_features)
