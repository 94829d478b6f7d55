-- uses: weather_answers
SELECT *, NOT bool_or(status IN ('ok', 'empty'))
              OVER (PARTITION BY station_id, datatype_id, request_year) AS needs_refetch
FROM (SELECT payload_id, station_id, datatype_id, request_year,
             coalesce(json_array_length(answer, '$.results'), 0)::BIGINT AS item_count,
             TRY_CAST(answer ->> '$.metadata.resultset.count' AS BIGINT) AS declared_count,
             CASE WHEN payload IS NULL THEN 'missing'
                  WHEN answer IS NULL THEN 'unreadable'
                  WHEN (answer ->> 'message') IS NOT NULL THEN 'service_error'
                  WHEN item_count = 0 THEN 'empty'
                  WHEN declared_count > item_count THEN 'short'
                  ELSE 'ok' END AS status
      FROM weather_answers)
