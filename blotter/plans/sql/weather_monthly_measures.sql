-- uses: weather_pairs
SELECT station_id, date_trunc('month', reading_date)::DATE AS month_start, count(*) AS temp_count,
       count(DISTINCT "temp") AS distinct_temps, avg("temp") AS avg_temp, min("temp") AS min_temp,
       max("temp") AS max_temp, sum(prcp) AS sum_prcp, max(prcp) AS max_prcp
FROM weather_pairs
WHERE "temp" IS NOT NULL AND prcp IS NOT NULL
GROUP BY ALL
