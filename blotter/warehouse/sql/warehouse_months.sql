SELECT list(month::DATE) AS months
FROM generate_series(DATE '2011-01-01', DATE '2019-12-01', INTERVAL 1 MONTH) t(month)
