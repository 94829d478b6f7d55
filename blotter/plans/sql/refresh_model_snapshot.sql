-- uses: build_warehouse
SELECT table_name AS source_table,
       if(table_name LIKE '%fact', 'fact_union', table_name) AS snapshot_table,
       row_count AS rows_inserted, row_count * cells_per_row AS filled_cells,
       sum(row_count) OVER ()::BIGINT AS total_rows_inserted
FROM build_warehouse
NATURAL JOIN (VALUES ('date_dim', 12), ('crime_code_dim', 3), ('location_dim', 11),
                     ('crime_incident_fact', 7), ('unemployment_fact', 3),
                     ('graduation_rate_fact', 3), ('weather_fact', 4)) t(table_name, cells_per_row)
