-- uses: complete_incidents
SELECT district, count(*) AS incident_count, count(*) FILTER (arrest) AS arrest_count,
       arrest_count / incident_count * 100 AS percentage_arrested
FROM complete_incidents
WHERE full_date BETWEEN DATE '2019-01-01' AND DATE '2019-02-01'
GROUP BY district
