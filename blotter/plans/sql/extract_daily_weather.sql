-- uses: weather_pairs
SELECT reading_date, "temp", prcp FROM weather_pairs WHERE station_id = 'WX0000001'
