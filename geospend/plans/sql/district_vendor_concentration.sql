-- uses: vendor_standings
WITH shares AS (
    SELECT geoid, position, obligation AS received,
        sum(obligation) OVER (PARTITION BY geoid) AS overall,
        sum(obligation) OVER (PARTITION BY geoid ORDER BY position) AS running
    FROM vendor_standings WHERE obligation > 0
)
SELECT geoid, count(*) AS vendors, sum(received)::DECIMAL(30, 2) AS obligation,
    max(received::DOUBLE / overall) AS top_share, sum(pow(received::DOUBLE / overall, 2)) AS hhi,
    (min(position) FILTER (5 * running >= 4 * overall))::BIGINT AS vendors_for_80pct
FROM shares
GROUP BY ALL
