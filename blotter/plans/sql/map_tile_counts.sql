-- uses: complete_incidents
SELECT zoom::BIGINT AS zoom, floor(2 ** zoom * (longitude + 180) / 360)::BIGINT AS tile_x,
       floor(2 ** zoom * (1 - asinh(tan(radians(latitude))) / pi()) / 2)::BIGINT AS tile_y,
       year, count(*) AS incident_count, count(*) FILTER (arrest) AS arrest_count,
       avg(latitude) AS avg_latitude, avg(longitude) AS avg_longitude
FROM (SELECT *, unnest([10, 12, 14, 16]) AS zoom FROM complete_incidents)
WHERE abs(latitude) < 85 AND abs(longitude) < 180
GROUP BY ALL
