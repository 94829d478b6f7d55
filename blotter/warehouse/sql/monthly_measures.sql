-- uses: complete_incidents, daily_indicators
SELECT month_start, coalesce(incidents, 0) AS incident_count, "temp", unemployment_rate, grad_rate
FROM (SELECT month_start, count(*) AS incidents FROM complete_incidents GROUP BY ALL)
FULL JOIN (SELECT date_trunc('month', full_date)::DATE AS month_start, max("temp") AS "temp",
                  max(unemployment_rate) AS unemployment_rate, max(grad_rate) AS grad_rate
           FROM daily_indicators GROUP BY ALL) USING (month_start)
