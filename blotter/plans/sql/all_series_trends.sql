-- uses: monthly_releases
SELECT series_id, count(*) AS point_count, nullif(regr_slope(y, x), 'NaN') AS slope_per_day,
       nullif(regr_intercept(y, x), 'NaN') AS intercept,
       CASE WHEN min(y) < max(y) THEN corr(y, x) ** 2 END AS r_squared
FROM (SELECT series_id, month_start - DATE '1970-01-01' AS x, max(series_value) AS y
      FROM monthly_releases
      WHERE series_value IS NOT NULL AND year(month_start) BETWEEN 2011 AND 2019
      GROUP BY ALL)
GROUP BY ALL
