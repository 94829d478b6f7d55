-- uses: complete_incidents
SELECT min(unique_key) AS unique_key,
       * EXCLUDE (unique_key, case_number, updated_on, full_date, month_start, year)
FROM complete_incidents
GROUP BY ALL
