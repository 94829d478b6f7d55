-- uses: complete_incidents, warehouse_months, monthly_measures
WITH volumes AS (
    SELECT primary_type, month_start, count(unique_key) AS y
    FROM (SELECT primary_type, unnest((FROM warehouse_months)) AS month_start
          FROM (SELECT DISTINCT primary_type FROM complete_incidents))
    LEFT JOIN complete_incidents USING (primary_type, month_start)
    GROUP BY ALL)
SELECT primary_type, indicator, count(x) AS month_count,
       CASE WHEN min(x) < max(x) AND count(DISTINCT y) FILTER (x IS NOT NULL) > 1
            THEN corr(y, x) END AS correlation,
       CASE WHEN min(x) < max(x) THEN regr_slope(y, x) END AS slope
FROM (FROM volumes LEFT JOIN monthly_measures USING (month_start))
UNPIVOT INCLUDE NULLS (x FOR indicator IN ("temp", unemployment_rate, grad_rate))
GROUP BY ALL
