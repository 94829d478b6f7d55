-- uses: date_dim, stacked_facts
SELECT date_dim.*,
       count(*) FILTER (table_name = 'crime_incident_fact') AS crime_incident_fact_rows,
       count(*) FILTER (table_name = 'unemployment_fact') AS unemployment_fact_rows,
       count(*) FILTER (table_name = 'graduation_rate_fact') AS graduation_rate_fact_rows,
       count(*) FILTER (table_name = 'weather_fact') AS weather_fact_rows
FROM date_dim LEFT JOIN stacked_facts USING (date_id)
GROUP BY ALL
