-- The addresses that are a Match, with their point and their money.
-- uses: typed_rows, address_answers
SELECT address, city, state, zip, lat, lon, count(*) AS transactions,
    coalesce(sum(amount), 0)::DECIMAL(30, 2) AS obligation
FROM typed_rows JOIN address_answers USING (address, city, state, zip)
WHERE match = 'Match'
GROUP BY ALL
