-- uses: winning_versions
SELECT * EXCLUDE (withdrawn, counted_month) FROM winning_versions WHERE NOT withdrawn
