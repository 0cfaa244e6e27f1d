-- uses: typed_rows, location_points
SELECT concat_ws(',',
        if(uei IS NULL, 'uei', NULL), if(name IS NULL, 'name', NULL),
        if(address IS NULL, 'address', NULL), if(city IS NULL, 'city', NULL),
        if(state IS NULL, 'state', NULL), if(zip IS NULL, 'zip', NULL),
        if(cd IS NULL, 'cd', NULL), if(county IS NULL, 'county', NULL)) AS null_fields,
    count(*) AS transactions, count(DISTINCT location) AS locations,
    count(*) FILTER (match = 'Match') AS exact_transactions,
    coalesce(sum(amount), 0)::DECIMAL(30, 2) AS obligation
FROM typed_rows JOIN location_points USING (location)
WHERE null_fields != ''
GROUP BY ALL
