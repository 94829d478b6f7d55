-- uses: weather_pairs
SELECT station_id, strftime(reading_date, '%Y%m%d') AS date_id, "temp", prcp
FROM weather_pairs
WHERE "temp" IS NOT NULL AND prcp IS NOT NULL
