-- uses: typed_rows, archive_standing
WITH actions AS (
    SELECT DISTINCT * EXCLUDE (archive_name, loaded_at) FROM typed_rows
    WHERE archive_name IN (SELECT path FROM archive_standing WHERE origin = 'load' AND is_current)
)
SELECT contract_award_unique_key, count(*) AS actions, min(action_day) AS first_day,
    max(action_day) AS last_day, coalesce(sum(amount), 0)::DECIMAL(30, 2) AS obligation,
    first(award_obligated ORDER BY action_day DESC NULLS LAST, modification_number DESC NULLS LAST,
          award_obligated DESC) FILTER (award_obligated IS NOT NULL) AS reported_obligation,
    (reported_obligation - obligation)::DECIMAL(30, 2) AS gap
FROM actions
WHERE contract_award_unique_key IS NOT NULL
GROUP BY contract_award_unique_key
