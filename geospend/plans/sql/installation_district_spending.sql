-- uses: mapped_districts, installations_in_districts, congress_facts
WITH sites AS (
    SELECT geoid, count(site_id) AS installations,
        count(*) FILTER (districts > 1) AS shared_installations
    FROM mapped_districts LEFT JOIN installations_in_districts USING (geoid) GROUP BY ALL
), money AS (
    SELECT geoid, coalesce(sum(amount), 0)::DECIMAL(30, 2) AS obligation,
        coalesce(sum(amount) FILTER (agency = 'Department of Defense'), 0)::DECIMAL(30, 2)
            AS defense_obligation
    FROM mapped_districts LEFT JOIN congress_facts USING (geoid) GROUP BY ALL
)
SELECT *, if(obligation > 0, defense_obligation::DOUBLE / obligation, NULL) AS defense_share
FROM sites JOIN money USING (geoid)
