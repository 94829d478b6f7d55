-- uses: monthly_measures
SELECT month_start, incident_count, unemployment_rate,
       nullif(regr_intercept(incident_count, x) OVER ()
              + regr_slope(incident_count, x) OVER () * x, 'NaN') AS incident_trend,
       nullif(regr_intercept(unemployment_rate, x) OVER ()
              + regr_slope(unemployment_rate, x) OVER () * x, 'NaN') AS unemployment_trend
FROM (SELECT *, month_start - DATE '1970-01-01' AS x FROM monthly_measures)
WHERE year(month_start) BETWEEN 2011 AND 2019
