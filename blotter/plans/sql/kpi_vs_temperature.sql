-- uses: monthly_measures
SELECT month_start, incident_count, "temp" AS max_temp
FROM monthly_measures
WHERE year(month_start) BETWEEN 2015 AND 2019
