-- uses: load_unemployment_fact, load_graduation_rate_fact, load_weather_fact
SELECT *, 'unemployment_fact' AS table_name FROM load_unemployment_fact
UNION ALL BY NAME SELECT *, 'graduation_rate_fact' AS table_name FROM load_graduation_rate_fact
UNION ALL BY NAME SELECT *, 'weather_fact' AS table_name FROM load_weather_fact
