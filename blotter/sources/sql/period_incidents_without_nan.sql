-- uses: period_incidents
SELECT * REPLACE (
    if(isnan(community_area), NULL, community_area) AS community_area,
    if(isnan(district), NULL, district) AS district,
    if(isnan(ward), NULL, ward) AS ward,
    if(isnan(latitude), NULL, latitude) AS latitude,
    if(isnan(longitude), NULL, longitude) AS longitude,
    if(isnan(x_coordinate), NULL, x_coordinate) AS x_coordinate,
    if(isnan(y_coordinate), NULL, y_coordinate) AS y_coordinate)
FROM period_incidents
