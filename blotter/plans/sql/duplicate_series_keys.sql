SELECT series_id, period_month, count(*) AS row_count, count(*) - 1 AS surplus_rows,
       count(DISTINCT series_value) AS distinct_values,
       count(DISTINCT released_on) AS distinct_releases,
       min(series_value) AS min_value, max(series_value) AS max_value
FROM labor_series
WHERE NOT isnan(series_value)
GROUP BY ALL
HAVING count(*) > 1
