-- uses: stacked_facts, date_dim, load_crime_code_dim, load_location_dim
SELECT table_name, full_date, year_week, fiscal_qtr, day_name, fbi_code, primary_type,
       location_description, community_area, district, ward, beat, block,
       latitude, longitude, x_coordinate, y_coordinate,
       arrest, domestic, description, unemployment_rate, grad_rate, "temp", prcp
FROM stacked_facts
LEFT JOIN date_dim USING (date_id)
LEFT JOIN load_crime_code_dim USING (code_id)
LEFT JOIN load_location_dim USING (location_id)
