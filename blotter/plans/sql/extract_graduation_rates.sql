-- uses: all_sheet_rates
SELECT year, grad_rate FROM all_sheet_rates WHERE sheet_id = 'citywide-4yr' AND year IS NOT NULL
