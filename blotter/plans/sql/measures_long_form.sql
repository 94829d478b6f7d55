-- uses: monthly_measures
SELECT month_start, measure, measure_value, dense_rank() OVER (ORDER BY month_start) AS position,
       format('{:,.2f}', measure_value) AS value_label
FROM (SELECT month_start, incident_count::DOUBLE AS "Number of Crimes", "temp" AS "Temperature",
             unemployment_rate AS "Unemployment Rate", grad_rate AS "Graduation Rate"
      FROM monthly_measures)
UNPIVOT INCLUDE NULLS (measure_value FOR measure IN (COLUMNS(* EXCLUDE (month_start))))
WHERE year(month_start) BETWEEN 2011 AND 2019
