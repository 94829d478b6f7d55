-- uses: extract_graduation_rates, extract_unemployment_rates, extract_daily_weather
WITH extracted(source_name, time_key, missing) AS (
    SELECT 'graduation', year::VARCHAR, (grad_rate IS NULL)::INT FROM extract_graduation_rates
    UNION ALL SELECT 'unemployment', month_start::VARCHAR, (unemployment_rate IS NULL)::INT
              FROM extract_unemployment_rates
    UNION ALL SELECT 'weather', reading_date::VARCHAR, ("temp" IS NULL)::INT + (prcp IS NULL)::INT
              FROM extract_daily_weather)
SELECT source_name, count(*) AS rows_in, sum(missing)::BIGINT AS null_cells,
       count(*) FILTER (missing > 0) AS rows_dropped,
       count(*) FILTER (missing = 0) - count(DISTINCT time_key) FILTER (missing = 0)
           AS surplus_duplicates,
       count(*) FILTER (missing = 0) AS rows_out
FROM extracted
GROUP BY ALL
