-- What the names of downloaded (`file`) and of loaded (`load`) archives tell.
WITH names AS (
    SELECT 'file' AS origin, path FROM archive_files WHERE path LIKE '%.zip'
    UNION SELECT 'load', archive_name FROM contract_actions
), parsed AS (
    SELECT origin, path, string_split(path, '/')[-1] AS file_name,
        regexp_extract(file_name, '^FY([0-9]{4})_([^_]+)_Contracts_Full', ['year', 'feed']) AS part,
        nullif(part['feed'], '') AS feed_code,
        nullif(part['year'], '')::INT AS fiscal_year,
        try_strptime(regexp_extract(path, '(?i)([0-9]{8})\.zip$', 1), '%Y%m%d')::DATE snapshot_date
    FROM names
)
SELECT * EXCLUDE (part), fiscal_year IS NULL OR row_number() OVER (
    PARTITION BY origin, feed_code, fiscal_year ORDER BY snapshot_date DESC NULLS LAST, path
) = 1 AS is_current
FROM parsed
