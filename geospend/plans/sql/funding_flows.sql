-- uses: typed_rows
WITH flows AS (
    SELECT fiscal_year, funding_agency_name, awarding_agency_name, count(*) AS transactions,
        count(DISTINCT contract_award_unique_key) AS awards,
        coalesce(sum(amount), 0)::DECIMAL(30, 2) AS obligation
    FROM typed_rows GROUP BY ALL
)
SELECT *, if(sum(obligation) OVER funder > 0, obligation::DOUBLE / sum(obligation) OVER funder, NULL)
    AS funder_share
FROM flows
WINDOW funder AS (PARTITION BY fiscal_year, funding_agency_name)
