-- uses: complete_incidents, warehouse_months
WITH points AS (
    SELECT block, month_start - DATE '1970-01-01' AS x, count(unique_key) AS y
    FROM (SELECT block, unnest((FROM warehouse_months)) AS month_start
          FROM (SELECT DISTINCT block FROM complete_incidents))
    LEFT JOIN complete_incidents USING (block, month_start)
    GROUP BY ALL)
SELECT block, sum(y)::BIGINT AS incident_count, count(*) FILTER (y > 0) AS active_months,
       regr_slope(y, x) AS slope_per_day, regr_intercept(y, x) AS intercept,
       CASE WHEN min(y) < max(y) THEN corr(y, x) ** 2 END AS r_squared
FROM points
GROUP BY ALL
