-- uses: period_incidents_without_nan, complete_incidents, load_crime_incident_fact
WITH dropped AS (
    SELECT *, CASE WHEN (arrest = domestic) IS NULL
                     OR (description || primary_type || fbi_code) IS NULL THEN 'other_missing'
                   WHEN block IS NULL THEN 'no_block' END AS obstacle
    FROM period_incidents_without_nan ANTI JOIN complete_incidents USING (unique_key)
), weighted AS (
    FROM load_location_dim
    NATURAL JOIN (SELECT location_id, count(*) AS weight FROM load_crime_incident_fact GROUP BY ALL)
)
SELECT unique_key, coalesce(obstacle, if(weight IS NULL, 'no_match', 'recovered')) AS status,
       c.* EXCLUDE (weight), nullif(count(weight) OVER candidates, 0) AS candidate_count,
       weight / sum(weight) OVER candidates * 100 AS support_pct
FROM dropped d LEFT JOIN weighted c
  ON obstacle IS NULL AND c.block = d.block
 AND (c.location_description = d.location_description AND c.community_area = d.community_area
      AND c.district = d.district AND c.ward = d.ward AND c.beat = d.beat
      AND c.latitude = d.latitude AND c.longitude = d.longitude
      AND c.x_coordinate = d.x_coordinate AND c.y_coordinate = d.y_coordinate) IS NOT false
WINDOW candidates AS (PARTITION BY unique_key)
QUALIFY row_number() OVER (PARTITION BY unique_key ORDER BY weight DESC, location_id) = 1
