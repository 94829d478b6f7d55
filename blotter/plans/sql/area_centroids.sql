-- uses: complete_incidents, load_location_dim
SELECT community_area, count(*) AS location_count, incident_count,
       avg(latitude) AS avg_latitude, avg(longitude) AS avg_longitude
FROM load_location_dim
NATURAL JOIN (SELECT community_area, count(*) AS incident_count
              FROM complete_incidents GROUP BY ALL)
GROUP BY ALL
