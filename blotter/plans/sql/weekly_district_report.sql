-- uses: complete_incidents, date_dim
WITH weeks AS (
    SELECT district, year, year_week, count(*) AS incident_count,
           count(*) FILTER (day_is_weekday = 1) AS weekday_count,
           count(*) FILTER (day_is_weekday = 0) AS weekend_count
    FROM complete_incidents NATURAL JOIN date_dim GROUP BY ALL)
SELECT weeks.*, if(year > 2011, coalesce(earlier, 0), NULL) AS prior_year_count,
       (incident_count - earlier) / earlier * 100 AS change_pct
FROM weeks
NATURAL LEFT JOIN (SELECT district, year + 1 AS year, year_week, incident_count AS earlier
                   FROM weeks)
