-- uses: stacked_facts
SELECT date_id, unemployment_rate, location_id, code_id, arrest::VARCHAR AS arrest,
       domestic::VARCHAR AS domestic, description, grad_rate, "temp", prcp, table_name
FROM stacked_facts
