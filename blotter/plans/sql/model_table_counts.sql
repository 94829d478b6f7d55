-- uses: stacked_facts
SELECT date_id[:4]::BIGINT AS year, count(*) AS union_rows, count(code_id) AS incident_count,
       count("temp") AS temp_count, count(DISTINCT date_id) AS date_rows,
       count(DISTINCT code_id) AS code_rows, count(DISTINCT location_id) AS location_rows,
       min(code_id) AS min_code_id, max(code_id) AS max_code_id
FROM stacked_facts
GROUP BY ALL
