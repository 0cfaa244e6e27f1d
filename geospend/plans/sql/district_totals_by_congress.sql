-- uses: transaction_districts
WITH totals AS (
    SELECT congress, geoid, coalesce(sum(amount), 0)::DECIMAL(30, 2) AS obligation,
        count(*) AS transactions, count(DISTINCT award) AS awards
    FROM transaction_districts WHERE congress IS NOT NULL AND geoid IS NOT NULL GROUP BY ALL
)
SELECT *, (rank() OVER (PARTITION BY congress ORDER BY obligation DESC))::INT AS district_rank,
    obligation::DOUBLE / nullif(sum(obligation) OVER (PARTITION BY congress), 0) AS share
FROM totals
