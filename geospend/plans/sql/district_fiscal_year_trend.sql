-- uses: transaction_districts, mapped_districts
WITH yearly AS (
    SELECT geoid, fiscal_year, coalesce(sum(amount), 0)::DECIMAL(30, 2) AS obligation,
        coalesce(sum(amount) FILTER (amount < 0), 0)::DECIMAL(30, 2) AS deobligated
    FROM (SELECT geoid, unnest(range(2008, 2027))::INT AS fiscal_year FROM mapped_districts)
    LEFT JOIN transaction_districts USING (geoid, fiscal_year)
    GROUP BY ALL
)
SELECT *, (obligation - lag(obligation) OVER years)::DECIMAL(30, 2) AS change,
    if(lag(obligation) OVER years > 0, change::DOUBLE / lag(obligation) OVER years, NULL) AS growth,
    (sum(obligation) OVER years)::DECIMAL(30, 2) AS cumulative
FROM yearly
WINDOW years AS (PARTITION BY geoid ORDER BY fiscal_year)
