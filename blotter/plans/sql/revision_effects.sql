-- uses: incident_versions, winning_versions
SELECT CASE WHEN now.withdrawn THEN 'withdrawn'
            WHEN was.unique_key IS NULL THEN 'reported_late'
            WHEN now.occurred_at IS DISTINCT FROM was.occurred_at THEN 'redated'
            WHEN (now.location_description, now.community_area, now.district, now.ward, now.beat,
                  now.block, now.latitude, now.longitude, now.x_coordinate, now.y_coordinate)
                 IS DISTINCT FROM
                 (was.location_description, was.community_area, was.district, was.ward, was.beat,
                  was.block, was.latitude, was.longitude, was.x_coordinate, was.y_coordinate)
                 THEN 'relocated'
            WHEN (now.fbi_code, now.primary_type) IS DISTINCT FROM (was.fbi_code, was.primary_type)
                 THEN 'reclassified'
            WHEN now.arrest IS DISTINCT FROM was.arrest THEN 'arrest_changed'
            ELSE 'other' END AS change,
       count(*) AS record_count,
       count(now.counted_month) - count(was.counted_month) AS net_incidents,
       count(now.counted_month) FILTER (now.arrest) - count(was.counted_month) FILTER (was.arrest)
           AS net_arrests
FROM winning_versions now
LEFT JOIN incident_versions was ON was.unique_key = now.unique_key AND was.revision_id IS NULL
WHERE now.revision_id IS NOT NULL
GROUP BY ALL
