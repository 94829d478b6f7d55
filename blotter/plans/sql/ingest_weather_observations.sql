-- uses: weather_items
SELECT payload_id, item_no, station_id, datatype, observed_at, raw_value,
       CASE WHEN observed_at IS NULL THEN 'bad_date' WHEN raw_value IS NULL THEN 'no_value'
            ELSE 'ok' END AS status
FROM weather_items
