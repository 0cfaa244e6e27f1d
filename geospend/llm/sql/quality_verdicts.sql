WITH texts AS MATERIALIZED (
    SELECT doc_id, [source] AS host, coalesce(text, '') AS body, md5(body) AS version,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents
), windows AS (
    SELECT doc_id, i FROM texts, unnest(generate_series(1, len(words) - 4)) AS t(i)
    QUALIFY count(*) OVER (PARTITION BY doc_id, array_to_string(words[i:i + 4], ' ')) > 1
), repeats AS (
    SELECT doc_id, count(DISTINCT i + k) AS repeated FROM windows, range(5) AS t(k) GROUP BY doc_id
), lines AS MATERIALIZED (
    SELECT doc_id, host, version, line, len(regexp_extract_all(line, '[^\x20\x09-\x0D]+')) AS n,
           trim(if(regexp_matches(line, '\pL'),
                   regexp_replace(lower(line), '[\x20\x09-\x0D0-9]+', ' ', 'g'),
                   regexp_replace(line, '[\x20\x09-\x0D]+', ' ', 'g')), ' ') AS form
    FROM texts, unnest(string_split(body, chr(10))) AS t(line) WHERE n > 0
), hosts AS (
    SELECT host, count(DISTINCT version) AS size FROM texts GROUP BY host
), frequencies AS (
    SELECT host, form, count(DISTINCT version) > greatest(4, 0.001 * size) AS boilerplate
    FROM lines JOIN hosts USING (host) GROUP BY host, form, size
), by_lines AS (
    SELECT doc_id, count(*) - count(DISTINCT line) AS copies, sum(n) FILTER (boilerplate) AS lost
    FROM lines JOIN frequencies USING (host, form) GROUP BY doc_id
), measured AS (
    SELECT doc_id, len(words) AS n_words,
           length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
           coalesce(copies, 0) AS n_dup_lines, coalesce(repeated, 0) AS n_repeat_words,
           n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed,
           coalesce(n_words - lost < greatest(10, 0.2 * n_words), false) AS depleted,
           coalesce(lost, 0)::BIGINT AS n_removed_words
    FROM texts LEFT JOIN repeats USING (doc_id) LEFT JOIN by_lines USING (doc_id)
)
SELECT * EXCLUDE (depleted, n_removed_words), NOT base_failed AND NOT depleted AS kept,
       depleted, n_removed_words
FROM measured
