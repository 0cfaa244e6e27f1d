-- uses: vendor_standings
SELECT * FROM vendor_standings WHERE position <= 10
