-- uses: load_crime_incident_fact, indicator_facts
SELECT *, 'crime_incident_fact' AS table_name FROM load_crime_incident_fact
UNION ALL BY NAME FROM indicator_facts
