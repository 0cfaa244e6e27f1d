-- uses: typed_rows, archive_standing
WITH marked AS (
    SELECT t.* EXCLUDE (archive_name, loaded_at, fiscal_year), s.fiscal_year, is_current
    FROM typed_rows t JOIN archive_standing s ON origin = 'load' AND path = archive_name
), numbered AS (
    SELECT fiscal_year, amount, is_current, row_number() OVER (PARTITION BY marked) AS copy_no
    FROM marked
)
SELECT fiscal_year,
    CASE WHEN NOT is_current THEN 'replaced' WHEN copy_no > 1 THEN 'repeated' ELSE 'current' END
        AS standing,
    count(*) AS transactions, coalesce(sum(amount), 0)::DECIMAL(30, 2) AS obligation
FROM numbered
GROUP BY ALL
