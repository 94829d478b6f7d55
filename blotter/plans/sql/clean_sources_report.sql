-- uses: extract_incidents, incident_cells, clean_incidents, indicator_cleaning
SELECT 'incidents' AS source_name, (SELECT count(*) FROM extract_incidents) AS rows_in,
       (SELECT count(*) FROM incident_cells WHERE cell IS NULL) AS null_cells,
       (SELECT count(*) FROM extract_incidents) - count(*) AS rows_dropped,
       count(*) - count(DISTINCT kept) AS surplus_duplicates, count(*) AS rows_out
FROM clean_incidents kept
UNION ALL FROM indicator_cleaning
