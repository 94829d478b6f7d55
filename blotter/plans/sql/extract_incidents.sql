-- uses: period_incidents
SELECT * EXCLUDE (unique_key, case_number, updated_on) FROM period_incidents
