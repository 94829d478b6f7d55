-- uses: monthly_measures
SELECT date_trunc('year', month_start)::DATE AS year_start,
       sum(incident_count)::BIGINT AS incident_count, max(grad_rate) AS grad_rate
FROM monthly_measures
WHERE year(month_start) BETWEEN 2011 AND 2019
GROUP BY ALL
