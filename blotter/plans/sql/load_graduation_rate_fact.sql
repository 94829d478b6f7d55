-- uses: extract_graduation_rates, date_dim
SELECT date_id, grad_rate
FROM extract_graduation_rates JOIN date_dim USING (year)
WHERE grad_rate IS NOT NULL
