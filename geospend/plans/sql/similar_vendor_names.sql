-- uses: typed_rows
WITH names AS (
    SELECT DISTINCT state, regexp_replace(upper(name), '[^A-Z0-9]', '', 'g') AS plain
    FROM typed_rows WHERE state != ''
), trigrams AS (
    SELECT state, plain, len(parts) AS size, unnest(parts) AS trigram
    FROM (SELECT *, list_distinct([plain[i:i + 2] FOR i IN range(1, len(plain) - 1)]) AS parts
          FROM names)
)
SELECT state, a.plain AS name_a, b.plain AS name_b,
    count(*) / (a.size + b.size - count(*)) AS similarity
FROM trigrams a JOIN trigrams b USING (state, trigram)
WHERE a.plain < b.plain
GROUP BY state, a.plain, b.plain, a.size, b.size
HAVING similarity >= 0.7
