-- uses: date_dim, load_crime_code_dim, load_location_dim, load_crime_incident_fact
-- uses: load_unemployment_fact, load_graduation_rate_fact, load_weather_fact
WITH stacked AS (
    SELECT 'date_dim' AS table_name, * FROM date_dim
    UNION ALL BY NAME SELECT 'crime_code_dim' AS table_name, * FROM load_crime_code_dim
    UNION ALL BY NAME SELECT 'location_dim' AS table_name, * FROM load_location_dim
    UNION ALL BY NAME SELECT 'crime_incident_fact' AS table_name, * FROM load_crime_incident_fact
    UNION ALL BY NAME SELECT 'unemployment_fact' AS table_name, * FROM load_unemployment_fact
    UNION ALL BY NAME SELECT 'graduation_rate_fact' AS table_name, * FROM load_graduation_rate_fact
    UNION ALL BY NAME SELECT 'weather_fact' AS table_name, * FROM load_weather_fact
), described AS (
    SELECT table_name, count(*) AS row_count,
           {'kind': lower(typeof(min(COLUMNS(* EXCLUDE (table_name))))),
            'different': count(DISTINCT COLUMNS(* EXCLUDE (table_name)))} AS "\0"
    FROM stacked GROUP BY table_name
)
SELECT table_name, column_name, replace(facts.kind, 'varchar', 'string') AS data_type, row_count,
       facts.different AS distinct_values
FROM (UNPIVOT described ON COLUMNS(* EXCLUDE (table_name, row_count))
      INTO NAME column_name VALUE facts)
WHERE facts.different > 0
