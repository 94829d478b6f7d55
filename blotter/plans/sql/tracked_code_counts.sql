-- uses: complete_incidents, load_crime_code_dim
SELECT district, year, count(*) AS incident_count,
       count(*) FILTER (code_id = 1001) AS code_1001_count,
       count(*) FILTER (code_id = 1002) AS code_1002_count
FROM complete_incidents NATURAL JOIN load_crime_code_dim
GROUP BY ALL
