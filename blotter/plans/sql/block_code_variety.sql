-- uses: complete_incidents
SELECT block, count(*) AS incident_count,
       count(DISTINCT (fbi_code, primary_type)) AS distinct_codes,
       if(count(DISTINCT fbi_code) = 1, min(fbi_code), '*') AS only_fbi_code,
       if(count(DISTINCT primary_type) = 1, min(primary_type), '*') AS only_primary_type
FROM complete_incidents
GROUP BY ALL
