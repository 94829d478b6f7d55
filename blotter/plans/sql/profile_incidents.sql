-- uses: incident_cells
SELECT column_name,
       CASE WHEN column_name IN ('arrest', 'domestic') THEN 'boolean'
            WHEN column_name IN ('description', 'primary_type', 'fbi_code', 'location_description',
                                 'block') THEN 'string'
            WHEN column_name = 'beat' THEN 'bigint'
            WHEN column_name = 'occurred_at' THEN 'timestamp_ntz'
            ELSE 'double' END AS col_data_type,
       CASE col_data_type WHEN 'string' THEN coalesce(sum(strlen(cell)), 0)
                          WHEN 'boolean' THEN count(*) ELSE 8 * count(*) END / 1048576 AS size_mib,
       size_mib / sum(size_mib) OVER () * 100 AS pct_of_total_size,
       count(cell) AS non_null_values, non_null_values / count(*) * 100 AS pct_non_null,
       count(*) - count(cell) AS null_values, null_values / count(*) * 100 AS pct_null,
       count(DISTINCT cell) AS distinct_values, count(*) AS row_count,
       round_even(favg(number) * 100, 0) / 100 AS mean,
       round_even(stddev_samp(number) * 100, 0) / 100 AS std,
       round_even(min(number) * 100, 0) / 100 AS min_value,
       round_even(quantile_cont(number, 0.25) * 100, 0) / 100 AS p25,
       round_even(quantile_cont(number, 0.5) * 100, 0) / 100 AS p50,
       round_even(quantile_cont(number, 0.75) * 100, 0) / 100 AS p75,
       round_even(max(number) * 100, 0) / 100 AS max_value
FROM incident_cells
GROUP BY column_name
