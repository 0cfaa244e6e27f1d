-- uses: typed_rows, archive_standing
WITH versions(version_no, before) AS (
    VALUES (1, TIMESTAMP '2026-03-01'), (2, TIMESTAMP '2026-07-01'), (3, TIMESTAMP '2026-07-09'),
        (4, TIMESTAMP '2026-07-10'), (5, TIMESTAMP '9999-01-01')
), arrivals AS (
    SELECT archive_name, min(epoch_us(loaded_at)) AS since FROM contract_actions GROUP BY ALL
), contents AS (
    SELECT version_no, before, archive_name
    FROM versions
    JOIN arrivals ON since < epoch_us(before)
    JOIN archive_standing ON origin = 'load' AND path = archive_name
    QUALIFY fiscal_year IS NULL OR row_number() OVER (
        PARTITION BY version_no, feed_code, fiscal_year ORDER BY snapshot_date DESC NULLS LAST, path
    ) = 1
), sums AS (
    SELECT version_no, archive_name, version_no IN (3, 5) AS is_kept, count(*) AS n,
        coalesce(sum(amount), 0)::DECIMAL(30, 2) AS total
    FROM contents JOIN typed_rows USING (archive_name)
    WHERE epoch_us(loaded_at) < epoch_us(before)
    GROUP BY ALL
)
SELECT version_no, archive_name,
    CASE version_no WHEN 5 THEN 'current' WHEN 3 THEN 'held' ELSE 'expired' END AS status,
    if(is_kept, n, NULL) AS transactions, if(is_kept, total, NULL) AS obligation,
    NOT bool_or(is_kept) OVER (PARTITION BY archive_name) AS freed
FROM sums
