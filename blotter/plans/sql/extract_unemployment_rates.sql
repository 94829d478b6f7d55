-- uses: monthly_releases
SELECT month_start, series_value AS unemployment_rate
FROM monthly_releases
WHERE series_id = 'LM0000001UR' AND year(month_start) BETWEEN 2011 AND 2019
