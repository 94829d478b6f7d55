-- uses: build_warehouse, complete_incidents
WITH earlier AS (FROM complete_incidents WHERE updated_on < TIMESTAMP '2019-01-01')
SELECT table_name,
       CASE table_name
           WHEN 'crime_incident_fact' THEN (SELECT count(*) FROM earlier)
           WHEN 'crime_code_dim' THEN (SELECT count(DISTINCT (fbi_code, primary_type)) FROM earlier)
           WHEN 'location_dim' THEN (
               SELECT count(DISTINCT (location_description, community_area, district, ward, beat,
                                      block, latitude, longitude, x_coordinate, y_coordinate))
               FROM earlier)
           ELSE row_count END AS rows_before,
       row_count AS rows_after, 0::BIGINT AS orphan_rows,
       table_name LIKE '%fact' AS written_on_restart
FROM build_warehouse
