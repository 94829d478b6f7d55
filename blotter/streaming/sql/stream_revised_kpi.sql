-- uses: winning_versions
SELECT counted_month AS month_start, district, count(*) AS incident_count,
       count(*) FILTER (arrest) AS arrest_count,
       arrest_count / incident_count * 100 AS percentage_arrested
FROM winning_versions
WHERE counted_month IS NOT NULL
GROUP BY counted_month, district
