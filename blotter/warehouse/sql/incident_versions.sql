SELECT *, CASE WHEN NOT withdrawn AND year(occurred_at) BETWEEN 2011 AND 2019
                AND (arrest = domestic) IS NOT NULL
                AND (description || primary_type || fbi_code) IS NOT NULL
                AND (location_description || block) IS NOT NULL
                AND NOT isnan(community_area + district + ward + beat)
                AND NOT isnan(latitude + longitude + x_coordinate + y_coordinate)
               THEN date_trunc('month', occurred_at)::DATE END AS counted_month
FROM (SELECT *, false AS withdrawn FROM incidents UNION ALL BY NAME FROM incident_revisions)
