SELECT series_id, TRY_CAST(period_month || '-01' AS DATE) AS month_start,
       if(isnan(series_value), NULL, series_value) AS series_value, released_on
FROM labor_series
WHERE regexp_full_match(period_month, '\d{4}-(0[1-9]|1[0-2])')
