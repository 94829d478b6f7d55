-- uses: complete_incidents
WITH blocks AS (
    SELECT district, year, block, sum(n)::BIGINT AS incident_count,
           first(primary_type ORDER BY n DESC, primary_type) AS top_primary_type
    FROM (SELECT district, year, block, primary_type, count(*) AS n
          FROM complete_incidents GROUP BY ALL)
    GROUP BY ALL)
SELECT district, year, row_number() OVER ranking AS position, block, incident_count,
       incident_count / sum(incident_count) OVER area * 100 AS pct_of_district,
       sum(incident_count) OVER ranking / sum(incident_count) OVER area * 100 AS cumulative_pct,
       top_primary_type
FROM blocks
WINDOW area AS (PARTITION BY district, year),
       ranking AS (PARTITION BY district, year ORDER BY incident_count DESC, block)
QUALIFY position <= 10
