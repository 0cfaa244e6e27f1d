SELECT archive_name, column_name, count(*) AS row_count, count(*) - count(value) AS null_count,
    count(*) FILTER (trim(value, ' ') = '') AS blank_count,
    count(DISTINCT value) AS distinct_count, max(length(value))::INT AS max_length
FROM (SELECT * EXCLUDE (loaded_at) FROM contract_actions)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (archive_name))))
GROUP BY ALL
