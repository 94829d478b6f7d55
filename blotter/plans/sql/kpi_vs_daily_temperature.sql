-- uses: date_dim, complete_incidents, daily_indicators
SELECT full_date, count(unique_key) AS incident_count, "temp" AS max_temp, prcp AS max_prcp
FROM date_dim
LEFT JOIN daily_indicators USING (full_date)
LEFT JOIN complete_incidents USING (full_date)
WHERE date_dim.year BETWEEN 2015 AND 2019
GROUP BY ALL
