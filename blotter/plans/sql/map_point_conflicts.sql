-- uses: complete_incidents, load_location_dim
SELECT latitude, longitude, count(*) AS incident_count,
       count(DISTINCT location_id) AS location_count, count(DISTINCT district) AS district_count,
       count(DISTINCT beat) AS beat_count, count(DISTINCT ward) AS ward_count,
       count(DISTINCT community_area) AS area_count, max(beat) AS max_beat,
       first(beat ORDER BY in_beat DESC, beat DESC) AS usual_beat
FROM (SELECT *, count(*) OVER (PARTITION BY latitude, longitude, beat) AS in_beat
      FROM complete_incidents NATURAL JOIN load_location_dim)
GROUP BY latitude, longitude
HAVING greatest(district_count, beat_count, ward_count, area_count) > 1
