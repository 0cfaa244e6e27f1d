-- The result lines for the address list and for the master table.
WITH split AS (
    SELECT origin, response_id, received_at, line,
        [nullif(replace(field, '""', '"'), '')
            FOR field IN regexp_extract_all(line, '"((?:[^"]|"")*)"', 1)] AS fields
    FROM (SELECT 'list' AS origin, * FROM geocoder_responses
          UNION ALL SELECT 'master', * FROM master_responses)
), checked AS (
    SELECT origin, response_id, received_at,
        coalesce(length(regexp_replace(line, '[^"]', '', 'g')) % 2 = 0 AND fields[1] IS NOT NULL
            AND fields[3] IN ('Match', 'No_Match', 'Tie'), false) AS accepted,
        CASE WHEN accepted THEN fields END AS f,
        [TRY_CAST(regexp_extract(
            text, '^ *([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?) *$', 1) AS DOUBLE)
            FOR text IN [split_part(f[6], ',', 1), regexp_extract(f[6], ',(.*)', 1)]] AS point
    FROM split
)
SELECT origin, received_at,
    response_id, accepted, f[1] AS id, f[2] AS input_address, f[3] AS match, f[4] AS match_type,
    f[5] AS matched_address, point[1] AS lon, point[2] AS lat, f[7] AS tiger_line_id, f[8] AS side
FROM checked
