-- uses: typed_rows
WITH RECURSIVE links AS (
    SELECT uei, first(owner ORDER BY action_day DESC NULLS LAST, owner) FILTER (owner != '') parent
    FROM (SELECT *, trim(recipient_parent_uei, ' ' || chr(160)) AS owner FROM typed_rows)
    WHERE uei != ''
    GROUP BY uei
), walks AS (
    SELECT uei, [uei] AS visited, parent AS upcoming FROM links
    UNION ALL
    SELECT w.uei, visited || [upcoming], l.parent
    FROM walks w LEFT JOIN links l ON l.uei = upcoming
    WHERE NOT list_contains(visited, upcoming)
), ends AS (
    SELECT uei, visited, visited[coalesce(list_position(visited, upcoming), -1):] AS loop
    FROM walks WHERE upcoming IS NULL OR list_contains(visited, upcoming)
)
SELECT uei, parent AS parent_uei, list_min(loop) AS root_uei,
    list_position(visited, root_uei) - 1 AS depth, len(loop) > 1 AS reaches_cycle
FROM ends JOIN links USING (uei)
