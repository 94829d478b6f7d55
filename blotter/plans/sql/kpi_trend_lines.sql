-- uses: measures_long_form
SELECT measure, count(y) AS point_count, nullif(regr_slope(y, x), 'NaN') AS slope_per_day,
       nullif(regr_intercept(y, x), 'NaN') AS intercept,
       CASE WHEN min(y) < max(y) THEN corr(y, x) ** 2 END AS r_squared
FROM (SELECT measure, month_start - DATE '1970-01-01' AS x, measure_value AS y
      FROM measures_long_form)
WHERE measure IN ('Number of Crimes', 'Unemployment Rate')
GROUP BY ALL
