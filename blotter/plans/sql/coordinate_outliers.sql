-- uses: complete_incidents
SELECT unique_key, beat, x_coordinate, y_coordinate, centre_x, centre_y,
       sqrt((x_coordinate - centre_x) ** 2 + (y_coordinate - centre_y) ** 2) AS distance_feet
FROM complete_incidents
NATURAL JOIN (SELECT beat, median(x_coordinate) AS centre_x, median(y_coordinate) AS centre_y
              FROM complete_incidents GROUP BY ALL)
WHERE distance_feet > 15840
