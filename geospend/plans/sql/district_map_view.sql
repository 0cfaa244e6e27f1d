-- uses: district_overview, congress_facts
WITH totals AS (
    SELECT geoid, sum(amount) AS spent FROM congress_facts
    WHERE agency = 'Department of Defense' GROUP BY ALL
)
SELECT objectid, geoid, district_pretty, rep_name, party,
    list_contains(string_split(committees, ';'), 'armed_services')::INT AS on_committee,
    coalesce(spent, 0)::DECIMAL(30, 2) AS obligation,
    round(obligation * 0.000001, 2)::DECIMAL(30, 2) AS millions,
    if(abs(obligation) < 1000000000, round(obligation * 0.000001)::VARCHAR,
       round(obligation * 0.000000001, 1) || 'B') AS label
FROM district_overview LEFT JOIN totals USING (geoid)
