-- uses: load_location_dim, incident_versions
WITH fed AS (
    SELECT min(revision_id) AS first_revision, location_description, community_area, district, ward,
           beat, block, latitude, longitude, x_coordinate, y_coordinate
    FROM incident_versions
    WHERE revision_id IS NOT NULL AND counted_month IS NOT NULL
    GROUP BY ALL)
SELECT *, false AS is_new FROM load_location_dim
UNION ALL
SELECT (SELECT 999 + count(*) FROM load_location_dim) + row_number() OVER (ORDER BY first_revision),
       * EXCLUDE (first_revision), true
FROM fed NATURAL ANTI JOIN load_location_dim
