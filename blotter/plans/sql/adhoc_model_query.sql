-- uses: complete_incidents, monthly_measures
WITH locations AS (
    SELECT year, count(*) AS incidents, count(*) FILTER (arrest) AS arrests, location_description,
           community_area, district, ward, beat, block, latitude, longitude, x_coordinate,
           y_coordinate
    FROM complete_incidents GROUP BY ALL)
FROM (SELECT year, district, sum(incidents)::BIGINT AS incident_count,
             sum(arrests) / sum(incidents) * 100 AS percentage_arrested, count(*) AS location_count,
             avg(latitude) AS avg_latitude, avg(longitude) AS avg_longitude
      FROM locations GROUP BY ALL)
LEFT JOIN (SELECT year(month_start) AS year, max("temp") AS max_temp,
                  max(unemployment_rate) AS unemployment_rate, max(grad_rate) AS grad_rate
           FROM monthly_measures GROUP BY ALL) USING (year)
