-- uses: stacked_facts, date_dim, load_crime_code_dim, load_location_dim
SELECT table_name, date_id, location_id, code_id FROM stacked_facts
UNION ALL BY NAME SELECT 'date_dim' AS table_name, date_id FROM date_dim
UNION ALL BY NAME SELECT 'crime_code_dim' AS table_name, code_id FROM load_crime_code_dim
UNION ALL BY NAME SELECT 'location_dim' AS table_name, location_id FROM load_location_dim
