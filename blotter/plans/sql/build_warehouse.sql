-- uses: warehouse_keys
SELECT table_name, count(*) AS row_count,
       count(DISTINCT coalesce(date_id, location_id::VARCHAR, code_id::VARCHAR)) AS distinct_keys,
       min(date_id) AS first_date_id, max(date_id) AS last_date_id
FROM warehouse_keys
GROUP BY ALL
