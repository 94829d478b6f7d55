-- uses: weather_readings
WITH days AS (
    SELECT station_id, reading_date, if(count(DISTINCT datatype) = 2, 'both', min(datatype)) AS has
    FROM weather_readings WHERE raw_value IS NOT NULL GROUP BY ALL),
gaps AS (
    SELECT station_id, reading_date + 1 AS gap_start,
           lead(reading_date) OVER (PARTITION BY station_id ORDER BY reading_date) - 1 AS gap_end
    FROM days WHERE has = 'both'
    QUALIFY gap_start <= gap_end)
SELECT gaps.*, gap_end - gap_start + 1 AS gap_days,
       count(*) FILTER (has = 'TOBS') AS tobs_only_days,
       count(*) FILTER (has = 'PRCP') AS prcp_only_days
FROM gaps
LEFT JOIN days ON days.station_id = gaps.station_id AND reading_date BETWEEN gap_start AND gap_end
GROUP BY ALL
