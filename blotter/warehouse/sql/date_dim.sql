SELECT strftime(d, '%Y%m%d') AS date_id, d::DATE AS full_date, year(d) AS year,
       strftime(d, '%U')::BIGINT AS year_week, day(d) AS year_day, year(d) AS fiscal_year,
       quarter(d)::VARCHAR AS fiscal_qtr, month(d) AS month, monthname(d) AS month_name,
       strftime(d, '%w') AS week_day, dayname(d) AS day_name,
       (isodow(d) <= 5)::BIGINT AS day_is_weekday
FROM generate_series(DATE '2005-01-01', DATE '2025-01-01', INTERVAL 1 DAY) days(d)
