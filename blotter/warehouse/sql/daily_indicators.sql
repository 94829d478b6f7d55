-- uses: indicator_facts
SELECT strptime(date_id, '%Y%m%d')::DATE AS full_date, max("temp") AS "temp", max(prcp) AS prcp,
       max(unemployment_rate) AS unemployment_rate, max(grad_rate) AS grad_rate
FROM indicator_facts
GROUP BY ALL
