-- uses: archive_standing
SELECT * EXCLUDE (origin), max(snapshot_date) OVER () AS last_modified_date
FROM archive_standing
WHERE origin = 'file'
