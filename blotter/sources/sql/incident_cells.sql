-- uses: period_incidents_without_nan
SELECT *, CASE WHEN column_name IN ('community_area', 'district', 'ward', 'beat', 'latitude',
                                    'longitude', 'x_coordinate', 'y_coordinate')
               THEN cell::DOUBLE END AS number
FROM (SELECT year(occurred_at) AS year,
             COLUMNS(* EXCLUDE (unique_key, case_number, updated_on))::VARCHAR
      FROM period_incidents_without_nan)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (year))))
