-- uses: complete_incidents
SELECT district, wait_days::BIGINT AS wait_days,
       count(*) FILTER (updated_on::DATE - full_date <= wait_days) AS published_count,
       count(*) AS incident_count, published_count / incident_count * 100 AS pct_published
FROM (SELECT *, unnest([1, 7, 30, 90, 365]) AS wait_days FROM complete_incidents)
GROUP BY district, wait_days
