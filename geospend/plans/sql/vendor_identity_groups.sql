-- uses: typed_rows
WITH RECURSIVE ties AS (
    SELECT DISTINCT uei, nullif(trim(recipient_duns, ' ' || chr(160)), '') AS duns
    FROM typed_rows WHERE uei != ''
), reach AS (
    SELECT uei, uei AS origin FROM ties
    UNION
    SELECT b.uei, origin FROM reach JOIN ties a USING (uei) JOIN ties b USING (duns)
    WHERE origin < b.uei
), members AS (
    SELECT uei, min(origin) AS group_uei FROM reach GROUP BY ALL
), sizes AS (
    SELECT group_uei, count(DISTINCT uei) AS group_size, count(DISTINCT duns) AS group_duns
    FROM members JOIN ties USING (uei) GROUP BY ALL
)
SELECT * FROM members JOIN sizes USING (group_uei)
