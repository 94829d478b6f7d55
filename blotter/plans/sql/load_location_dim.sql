-- uses: complete_incidents
SELECT 999 + row_number() OVER (ORDER BY first_key) AS location_id, * EXCLUDE (first_key)
FROM (SELECT min(unique_key) AS first_key, location_description, community_area, district, ward,
             beat, block, latitude, longitude, x_coordinate, y_coordinate
      FROM complete_incidents GROUP BY ALL)
