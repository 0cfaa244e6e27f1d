-- uses: seat_features
SELECT DISTINCT geoid FROM seat_features WHERE geoid IS NOT NULL
