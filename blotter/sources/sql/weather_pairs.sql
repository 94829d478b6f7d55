-- uses: weather_readings
SELECT station_id, t.reading_date, t.raw_value / 10 * 1.8::DOUBLE + 32 AS "temp",
       p.raw_value / 25.4::DOUBLE AS prcp
FROM weather_readings t JOIN weather_readings p USING (station_id, observed_at)
WHERE t.datatype = 'TOBS' AND p.datatype = 'PRCP'
