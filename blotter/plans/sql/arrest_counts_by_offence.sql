-- uses: period_incidents
SELECT primary_type, domestic, count(*) AS incident_count, count(*) FILTER (arrest) AS arrest_count,
       count(*) FILTER (NOT arrest) AS no_arrest_count,
       arrest_count / nullif(arrest_count + no_arrest_count, 0) * 100 AS percentage_arrested
FROM period_incidents
GROUP BY primary_type, domestic
