-- The attributed transactions of the 118th Congress, a missing amount counting as 0.
-- uses: transaction_districts
SELECT * REPLACE (coalesce(amount, 0) AS amount) FROM transaction_districts WHERE congress = 118
