-- uses: complete_incidents
WITH steps AS (
    SELECT block, occurred_at, arrest,
           occurred_at > lag(occurred_at) OVER (PARTITION BY block ORDER BY occurred_at)
                         + INTERVAL 72 HOUR AS opens
    FROM complete_incidents)
SELECT block, min(occurred_at) AS started_at, max(occurred_at) AS ended_at,
       count(*) AS incident_count, count(*) FILTER (arrest) AS arrest_count
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY block ORDER BY occurred_at) AS run
      FROM steps)
GROUP BY block, run
HAVING count(*) >= 3
