-- uses: complete_incidents, load_crime_code_dim, load_location_dim
SELECT strftime(occurred_at, '%Y%m%d') AS date_id, location_id, code_id, arrest, domestic,
       description
FROM complete_incidents NATURAL JOIN load_crime_code_dim NATURAL JOIN load_location_dim
