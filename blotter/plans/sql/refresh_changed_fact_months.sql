-- uses: incident_versions, winning_versions
WITH states AS (
    SELECT false AS is_after, * FROM incident_versions
    WHERE revision_id IS NULL OR updated_on < TIMESTAMP '2019-01-01'
    QUALIFY row_number() OVER (PARTITION BY unique_key
                               ORDER BY updated_on DESC, revision_id DESC NULLS LAST) = 1
    UNION ALL SELECT true, * FROM winning_versions),
changed AS (
    SELECT unique_key FROM winning_versions
    WHERE revision_id IS NOT NULL AND updated_on >= TIMESTAMP '2019-01-01')
SELECT counted_month AS month_start,
       count(*) FILTER (NOT is_after) AS rows_before, count(*) FILTER (is_after) AS rows_after,
       count(*) FILTER (arrest AND NOT is_after) AS arrests_before,
       count(*) FILTER (arrest AND is_after) AS arrests_after,
       count(DISTINCT changed.unique_key) AS changed_keys
FROM states LEFT JOIN changed USING (unique_key)
WHERE counted_month IS NOT NULL
GROUP BY ALL
