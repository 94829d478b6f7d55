-- uses: period_incidents_without_nan
SELECT unique_key,
       999 + dense_rank() OVER (
           ORDER BY location_description NULLS FIRST, community_area NULLS FIRST,
                    district NULLS FIRST, ward NULLS FIRST, beat NULLS FIRST, block NULLS FIRST,
                    latitude NULLS FIRST, longitude NULLS FIRST,
                    x_coordinate NULLS FIRST, y_coordinate NULLS FIRST) AS location_id,
       999 + dense_rank() OVER (ORDER BY fbi_code NULLS FIRST, primary_type NULLS FIRST) AS code_id
FROM period_incidents_without_nan
