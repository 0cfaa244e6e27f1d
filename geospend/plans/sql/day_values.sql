-- Every published date with its day, fiscal year and Congress.
SELECT text,
    CASE WHEN regexp_matches(text, '^[0-9]{4}-[0-9]{2}-[0-9]{2}') AND text NOT LIKE '0000%'
         THEN TRY_CAST(text[1:10] AS DATE) END AS value,
    (year(value) + (month(value) >= 10)::INT)::INT AS fiscal_year,
    floor((year(value) - (dayofyear(value) < 3)::INT - 1787) / 2)::INT AS congress
FROM (
    SELECT DISTINCT unnest([
        action_date, period_of_performance_start_date, period_of_performance_current_end_date
    ]) AS text
    FROM contract_actions
)
