-- uses: complete_incidents, daily_indicators
SELECT (floor("temp" / 10) * 10)::BIGINT AS temp_band, prcp > 0 AS is_wet,
       count(DISTINCT full_date) AS day_count, count(unique_key) AS incident_count,
       count(*) FILTER (domestic) AS domestic_count, incident_count / day_count AS incidents_per_day
FROM daily_indicators LEFT JOIN complete_incidents USING (full_date)
WHERE "temp" IS NOT NULL
GROUP BY temp_band, is_wet
