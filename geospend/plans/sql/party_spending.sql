-- uses: seat_features, district_agency_pivot
SELECT party, agency, count(*) AS districts, count(*) FILTER (p.obligation > 0) AS funded_districts,
    sum(p.obligation)::DECIMAL(30, 2) AS obligation,
    median(p.obligation::DOUBLE) AS median_obligation
FROM (SELECT geoid, first(party ORDER BY objectid) AS party FROM seat_features GROUP BY ALL)
JOIN district_agency_pivot p USING (geoid)
GROUP BY ALL
