-- uses: transaction_districts, mapped_districts
WITH active AS (
    SELECT DISTINCT uei, geoid, fiscal_year, min(fiscal_year) OVER (PARTITION BY uei) AS first_year
    FROM transaction_districts
    WHERE uei != '' AND fiscal_year BETWEEN 2008 AND 2026
), paired AS (
    SELECT geoid, fiscal_year, first_year, was_there
    FROM active
    FULL JOIN (SELECT uei, geoid, fiscal_year + 1 AS fiscal_year, true AS was_there FROM active)
        USING (uei, geoid, fiscal_year)
)
SELECT geoid, fiscal_year, count(first_year) AS vendors,
    count(first_year) FILTER (was_there) AS retained,
    count(*) FILTER (first_year = fiscal_year) AS entrants,
    count(*) FILTER (first_year < fiscal_year AND was_there IS NULL) AS arrivals,
    count(was_there) FILTER (first_year IS NULL) AS lost
FROM (SELECT geoid, unnest(range(2008, 2027))::INT AS fiscal_year FROM mapped_districts)
LEFT JOIN paired USING (geoid, fiscal_year)
GROUP BY geoid, fiscal_year
