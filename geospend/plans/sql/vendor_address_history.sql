-- uses: typed_rows
WITH days AS (
    SELECT uei, action_day, place, address, city, state, zip
    FROM typed_rows
    WHERE action_day IS NOT NULL AND '' NOT IN (uei, address, city, state, zip)
    GROUP BY uei, action_day, place, address, city, state, zip
    QUALIFY row_number() OVER (
        PARTITION BY uei, action_day ORDER BY count(*) DESC, address, city, state, zip) = 1
), runs AS (
    SELECT *, row_number() OVER (PARTITION BY uei ORDER BY action_day)
        - row_number() OVER (PARTITION BY uei, place ORDER BY action_day) AS run
    FROM days
)
SELECT uei, (row_number() OVER periods)::INT AS period_no, address, city, state, zip,
    min(action_day) AS valid_from, lead(min(action_day)) OVER periods AS valid_to,
    count(*) AS action_days
FROM runs
GROUP BY uei, run, address, city, state, zip
WINDOW periods AS (PARTITION BY uei ORDER BY min(action_day))
