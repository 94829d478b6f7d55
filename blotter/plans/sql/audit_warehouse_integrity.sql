-- uses: warehouse_keys
WITH keys AS (
    UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM warehouse_keys)
    ON date_id, location_id, code_id INTO NAME key_name VALUE key_value),
relations(check_name, table_name, target, key_name) AS (VALUES
    ('references', 'crime_incident_fact', 'date_dim', 'date_id'),
    ('references', 'crime_incident_fact', 'crime_code_dim', 'code_id'),
    ('references', 'crime_incident_fact', 'location_dim', 'location_id'),
    ('references', 'unemployment_fact', 'date_dim', 'date_id'),
    ('references', 'graduation_rate_fact', 'date_dim', 'date_id'),
    ('references', 'weather_fact', 'date_dim', 'date_id'),
    ('coverage', 'crime_incident_fact', 'unemployment_fact', 'date_id'),
    ('coverage', 'crime_incident_fact', 'graduation_rate_fact', 'date_id'),
    ('coverage', 'crime_incident_fact', 'weather_fact', 'date_id'))
SELECT 'unique' AS check_name, table_name, key_name AS target, count(*) AS checked_rows,
       count(*) - count(DISTINCT key_value) AS failed_rows
FROM keys
WHERE table_name <> 'crime_incident_fact'
GROUP BY ALL
UNION ALL
SELECT check_name, table_name, target, count(*), count(*) - count(found)
FROM relations NATURAL JOIN keys
NATURAL LEFT JOIN (SELECT DISTINCT table_name AS target, key_name, key_value, 1 AS found FROM keys)
GROUP BY ALL
