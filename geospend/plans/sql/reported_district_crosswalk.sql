-- uses: transaction_districts
WITH pairs AS (
    SELECT cd, geoid, count(*) AS transactions,
        count(*) FILTER (match = 'Match') AS exact_transactions,
        coalesce(sum(amount), 0)::DECIMAL(30, 2) AS obligation
    FROM transaction_districts GROUP BY ALL
)
SELECT *, transactions / sum(transactions) OVER (PARTITION BY cd) AS share,
    geoid IS NOT NULL AND row_number() OVER (
        PARTITION BY cd, geoid IS NULL ORDER BY transactions DESC, geoid) = 1 AS is_main
FROM pairs
