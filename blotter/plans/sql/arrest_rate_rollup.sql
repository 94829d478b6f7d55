-- uses: complete_incidents
SELECT CASE grouping(district, beat) WHEN 0 THEN 'beat' WHEN 1 THEN 'district' ELSE 'city' END
           AS area_level,
       district, beat, year, count(*) AS incident_count, count(*) FILTER (arrest) AS arrest_count,
       arrest_count / incident_count * 100 AS percentage_arrested
FROM complete_incidents
GROUP BY ROLLUP (district, beat), ROLLUP (year)
HAVING count(*) > 0
