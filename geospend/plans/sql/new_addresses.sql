-- uses: typed_rows
SELECT address, city, state, zip, count(*) AS transactions, min(loaded_at) AS first_loaded_at
FROM typed_rows
WHERE place NOT IN (
    SELECT place FROM typed_rows WHERE loaded_at < TIMESTAMPTZ '2026-03-01 00:00:00+00')
GROUP BY ALL
