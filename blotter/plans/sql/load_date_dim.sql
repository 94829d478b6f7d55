-- uses: date_dim
FROM date_dim
