-- uses: kpi_location_counts
SELECT district, latitude, longitude, block, 6378137 * radians(longitude) AS mercator_x,
       6378137 * asinh(tan(radians(latitude))) AS mercator_y,
       incident_count, max_beat, max_community_area, max_ward
FROM kpi_location_counts
WHERE district = 1 AND abs(latitude) < 90
  AND mercator_x BETWEEN -9755575.2261185329 AND -9753875.1307578292
  AND mercator_y BETWEEN 5142500.6081899423 AND 5143839.1758383997
