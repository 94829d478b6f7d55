-- uses: weather_answers
SELECT payload_id, station_id, fetched_at, item_no, item ->> 'datatype' AS datatype,
       CASE WHEN regexp_full_match(item ->> 'date', '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d')
            THEN try_strptime(item ->> 'date', '%Y-%m-%dT%H:%M:%S') END AS observed_at,
       TRY_CAST(item ->> 'value' AS DOUBLE) AS raw_value
FROM (SELECT *, unnest(items) AS item, unnest(range(len(items))) AS item_no
      FROM (SELECT payload_id, station_id, fetched_at, answer -> '$.results[*]' AS items
            FROM weather_answers))
