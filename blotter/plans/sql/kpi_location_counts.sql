-- uses: complete_incidents
SELECT district, latitude, longitude, block, count(*) AS incident_count, max(beat) AS max_beat,
       max(community_area) AS max_community_area, max(ward) AS max_ward
FROM complete_incidents
WHERE full_date BETWEEN DATE '2019-01-01' AND DATE '2019-03-31'
GROUP BY ALL
