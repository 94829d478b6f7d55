-- uses: complete_incidents, winning_versions
WITH builds AS (
    SELECT 'old' AS age, * FROM complete_incidents
    UNION ALL BY NAME SELECT 'new' AS age, * FROM winning_versions WHERE counted_month IS NOT NULL
), members AS (
    SELECT if(grouping(fbi_code) = 0, 'crime_code_dim', 'location_dim') AS table_name,
           min(unique_key) FILTER (age = 'old') AS old_first,
           min(unique_key) FILTER (age = 'new') AS new_first,
           count(*) FILTER (age = 'old') AS old_fact_rows,
           count(*) FILTER (age = 'new') AS new_fact_rows
    FROM builds
    GROUP BY GROUPING SETS ((fbi_code, primary_type),
                            (location_description, community_area, district, ward, beat, block,
                             latitude, longitude, x_coordinate, y_coordinate))
), numbered AS (
    SELECT table_name,
           if(old_fact_rows > 0, 999 + rank() OVER (PARTITION BY table_name ORDER BY old_first),
              NULL) AS old_id,
           if(new_fact_rows > 0, 999 + rank() OVER (PARTITION BY table_name ORDER BY new_first),
              NULL) AS new_id,
           old_fact_rows, new_fact_rows
    FROM members
)
SELECT *, CASE WHEN old_id IS NULL THEN 'added' WHEN new_id IS NULL THEN 'removed'
               WHEN old_id = new_id THEN 'kept' ELSE 'renumbered' END AS status
FROM numbered
