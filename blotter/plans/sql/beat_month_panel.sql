-- uses: complete_incidents, warehouse_months, monthly_measures
WITH panel AS (
    SELECT beat, month_start, count(unique_key) AS incident_count,
           count(*) FILTER (arrest) AS arrest_count, count(*) FILTER (domestic) AS domestic_count
    FROM (SELECT beat, unnest((FROM warehouse_months)) AS month_start
          FROM (SELECT DISTINCT beat FROM complete_incidents))
    LEFT JOIN complete_incidents USING (beat, month_start)
    GROUP BY ALL)
SELECT panel.*, lag(panel.incident_count, 1) OVER history AS prior_month_count,
       lag(panel.incident_count, 12) OVER history AS prior_year_count,
       "temp" AS max_temp, unemployment_rate, grad_rate
FROM panel LEFT JOIN monthly_measures USING (month_start)
WINDOW history AS (PARTITION BY beat ORDER BY month_start)
