-- uses: complete_incidents, load_location_dim
SELECT month_start, count(DISTINCT year(updated_on)) AS delivery_count, count(*) AS row_count,
       count(*) FILTER (arrest) AS arrest_count, count(DISTINCT location_id) AS location_count
FROM complete_incidents NATURAL JOIN load_location_dim
GROUP BY month_start
