-- uses: all_area_unemployment_days
SELECT date_id, unemployment_rate FROM all_area_unemployment_days WHERE series_id = 'LM0000001UR'
