-- uses: extract_daily_weather
SELECT strftime(reading_date, '%Y%m%d') AS date_id, "temp", prcp
FROM extract_daily_weather
WHERE "temp" IS NOT NULL AND prcp IS NOT NULL
