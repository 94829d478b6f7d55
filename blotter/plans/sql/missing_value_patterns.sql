-- uses: period_incidents_without_nan
WITH marked AS (
    SELECT primary_type, concat_ws(',',
        if(arrest IS NULL, 'arrest', NULL),
        if(domestic IS NULL, 'domestic', NULL),
        if(description IS NULL, 'description', NULL),
        if(primary_type IS NULL, 'primary_type', NULL),
        if(fbi_code IS NULL, 'fbi_code', NULL),
        if(location_description IS NULL, 'location_description', NULL),
        if(community_area IS NULL, 'community_area', NULL),
        if(district IS NULL, 'district', NULL),
        if(ward IS NULL, 'ward', NULL),
        if(beat IS NULL, 'beat', NULL),
        if(block IS NULL, 'block', NULL),
        if(latitude IS NULL, 'latitude', NULL),
        if(longitude IS NULL, 'longitude', NULL),
        if(x_coordinate IS NULL, 'x_coordinate', NULL),
        if(y_coordinate IS NULL, 'y_coordinate', NULL)) AS missing
    FROM period_incidents_without_nan)
SELECT primary_type, if(missing = '', 'none', missing) AS missing_columns,
       count(*) AS incident_count,
       count(*) / sum(count(*)) OVER (PARTITION BY primary_type) * 100 AS pct_of_type
FROM marked
GROUP BY primary_type, missing
