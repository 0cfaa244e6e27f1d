-- uses: typed_rows
WITH awards AS (
    SELECT min(awarding_agency_name) AS agency, min(start_day) AS since, max(end_day) AS until
    FROM typed_rows WHERE contract_award_unique_key IS NOT NULL GROUP BY contract_award_unique_key
), months AS (
    SELECT unnest(range(DATE '2007-10-01', DATE '2026-10-01', INTERVAL 1 MONTH))::DATE AS month
)
SELECT agency, month, count(*) AS active, count(*) FILTER (since >= month) AS started,
    count(*) FILTER (until <= last_day(month)) AS ended
FROM awards JOIN months ON since <= last_day(month) AND until >= month
WHERE agency IS NOT NULL AND since <= until
GROUP BY ALL
