-- uses: period_incidents_without_nan, complete_incidents
SELECT occurred_at::DATE AS full_date, district, count(*) FILTER (clean) AS incident_count,
       count(*) FILTER (clean AND arrest) AS arrest_count,
       count(*) FILTER (NOT clean) AS dropped_count,
       arrest_count / nullif(incident_count, 0) * 100 AS percentage_arrested
FROM (SELECT *, unique_key IN (SELECT unique_key FROM complete_incidents) AS clean
      FROM period_incidents_without_nan)
GROUP BY full_date, district
