-- uses: monthly_releases, date_dim
SELECT series_id, date_id, series_value AS unemployment_rate
FROM monthly_releases JOIN date_dim ON date_trunc('month', full_date) = month_start
WHERE ends_with(series_id, 'UR') AND series_value IS NOT NULL AND year BETWEEN 2011 AND 2019
