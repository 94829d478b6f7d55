-- uses: complete_incidents
SELECT *, x_coordinate AS x, y_coordinate AS y
FROM complete_incidents
WHERE x_coordinate > 0 AND y_coordinate > 0
