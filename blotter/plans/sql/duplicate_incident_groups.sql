-- uses: complete_incidents
SELECT min(unique_key) AS first_key, max(unique_key) AS last_key, occurred_at, block, primary_type,
       count(*) AS row_count, count(*) - 1 AS surplus_rows,
       count(DISTINCT case_number) AS distinct_cases
FROM complete_incidents
GROUP BY arrest, domestic, description, primary_type, fbi_code, occurred_at,
       location_description, community_area, district, ward, beat, block,
       latitude, longitude, x_coordinate, y_coordinate
HAVING count(*) > 1
