-- uses: incident_cells
SELECT year, column_name, count(*) AS row_count, count(*) - count(cell) AS null_values,
       null_values / row_count * 100 AS pct_null, count(DISTINCT cell) AS distinct_values,
       count(DISTINCT cell) FILTER (year = first_year) AS new_values
FROM (SELECT *, min(year) OVER (PARTITION BY column_name, cell) AS first_year FROM incident_cells)
GROUP BY year, column_name
