-- uses: monthly_releases
SELECT series_id, month_start, first(v ORDER BY day DESC, v DESC) AS series_value,
       max(day) AS released_on, first(v ORDER BY day, v DESC) AS first_value
FROM monthly_releases releases(series_id, month_start, v, day)
WHERE v IS NOT NULL
GROUP BY ALL
