-- uses: complete_incidents
SELECT * EXCLUDE (unique_key, case_number, updated_on, full_date, month_start, year)
FROM complete_incidents
