-- uses: weather_readings
WITH winners AS (
    SELECT *, count(*) OVER (PARTITION BY station_id, reading_date, datatype) - 1 AS losers
    FROM weather_readings
    WHERE raw_value IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY station_id, reading_date, datatype
                               ORDER BY fetched_at DESC, payload_id DESC, item_no DESC) = 1)
SELECT station_id, reading_date, t.raw_value / 10 * 1.8::DOUBLE + 32 AS "temp",
       p.raw_value / 25.4::DOUBLE AS prcp, t.losers + p.losers AS superseded_readings
FROM winners t JOIN winners p USING (station_id, reading_date)
WHERE t.datatype = 'TOBS' AND p.datatype = 'PRCP'
