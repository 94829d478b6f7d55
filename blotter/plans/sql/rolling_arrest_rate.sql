-- uses: complete_incidents, date_dim
WITH reach AS (
    SELECT district, arrest, age, full_date + age::INT AS full_date
    FROM (SELECT *, unnest(range(28)) AS age FROM complete_incidents))
SELECT district, full_date, count(*) FILTER (age = 0) AS day_incidents,
       count(age) AS window_incidents, count(*) FILTER (arrest) AS window_arrests,
       window_arrests / nullif(window_incidents, 0) * 100 AS percentage_arrested
FROM (SELECT district, unnest((SELECT list(full_date) FROM date_dim)) AS full_date
      FROM (SELECT DISTINCT district FROM complete_incidents))
LEFT JOIN reach USING (district, full_date)
WHERE full_date BETWEEN DATE '2011-01-28' AND DATE '2019-12-31'
GROUP BY district, full_date
