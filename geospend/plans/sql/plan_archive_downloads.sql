WITH readable AS (
    SELECT *, CASE WHEN json_valid(body) THEN json_extract(body, '$.monthly_files') END AS files
    FROM archive_listings
), latest AS (
    SELECT feed_code, fiscal_year, listing_id,
        [f FOR f IN json_extract(files, '$[*]')
            IF contains(f ->> 'file_name', 'Contracts_Full')][1] AS entry
    FROM readable
    WHERE json_type(files) = 'ARRAY'
    QUALIFY row_number() OVER (
        PARTITION BY feed_code, fiscal_year ORDER BY fetched_at DESC, listing_id DESC) = 1
), wanted AS (
    SELECT DISTINCT feed_code, unnest(range(2008, 2027))::INT AS fiscal_year FROM archive_listings
)
SELECT feed_code, fiscal_year, entry ->> 'file_name' AS file_name, entry ->> 'url' AS url,
    CASE WHEN listing_id IS NULL THEN 'no_listing'
         WHEN entry IS NULL THEN 'no_full_file'
         WHEN file_name IN (SELECT string_split(path, '/')[-1] FROM archive_files) THEN 'present'
         ELSE 'pending' END AS status
FROM wanted LEFT JOIN latest USING (feed_code, fiscal_year)
