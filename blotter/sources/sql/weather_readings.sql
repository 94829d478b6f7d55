-- uses: weather_items
SELECT *, observed_at::DATE AS reading_date
FROM weather_items
WHERE datatype IN ('TOBS', 'PRCP') AND year(observed_at) BETWEEN 2011 AND 2019
