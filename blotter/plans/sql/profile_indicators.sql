-- uses: extract_graduation_rates, extract_unemployment_rates, extract_daily_weather
WITH cells(source_name, column_name, number) AS (
    SELECT 'graduation', 'grad_rate', grad_rate FROM extract_graduation_rates
    UNION ALL SELECT 'unemployment', 'unemployment_rate', unemployment_rate
              FROM extract_unemployment_rates
    UNION ALL SELECT 'weather', 'temp', "temp" FROM extract_daily_weather
    UNION ALL SELECT 'weather', 'prcp', prcp FROM extract_daily_weather)
SELECT source_name, column_name, 'double' AS col_data_type, 8 * count(*) / 1048576 AS size_mib,
       size_mib / sum(size_mib) OVER (PARTITION BY source_name) * 100 AS pct_of_total_size,
       count(number) AS non_null_values, non_null_values / count(*) * 100 AS pct_non_null,
       count(*) - count(number) AS null_values, null_values / count(*) * 100 AS pct_null,
       count(DISTINCT number) AS distinct_values, count(*) AS row_count,
       round_even(favg(number) * 100, 0) / 100 AS mean,
       round_even(stddev_samp(number) * 100, 0) / 100 AS std,
       round_even(min(number) * 100, 0) / 100 AS min_value,
       round_even(quantile_cont(number, 0.25) * 100, 0) / 100 AS p25,
       round_even(quantile_cont(number, 0.5) * 100, 0) / 100 AS p50,
       round_even(quantile_cont(number, 0.75) * 100, 0) / 100 AS p75,
       round_even(max(number) * 100, 0) / 100 AS max_value
FROM cells
GROUP BY source_name, column_name
